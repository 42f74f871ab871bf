"""Multi-word dictionary phrases found in token arrays.

Phrases are matched with an equality key instead of a scan over the
dictionary: every word that opens a phrase of the lexicon emits its n-grams
of those phrases' lengths, and an equi-join on the n-gram text finds the hits.
The lexicon is broadcast when it is checked to be small; otherwise the
join shuffles both sides on the n-gram.

Overlap rules (longest match, left to right) are applied afterwards to the
hits of one sentence, whose number is bounded by the sentence length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.operators.relational import broadcast_if_small

LEXICON_BROADCAST_ROWS = 1_000_000


def match_all(texts: DataFrame, keys: Sequence[str], tokens_col: str, lexicon: DataFrame,
              phrase_col: str = "phrase", lexicon_cols: Sequence[str] = ()) -> DataFrame:
    """Every occurrence of every lexicon phrase in ``tokens_col``, overlaps included.

    Returns ``keys``, ``start`` (1-based), ``n_tokens``, ``phrase`` and
    ``lexicon_cols``. Tokens and phrases are compared exactly; callers
    upper-case both sides.
    """
    lex = lexicon.select(F.col(phrase_col).alias("phrase"), *lexicon_cols)
    words = F.split("phrase", " ")
    openings = lex.groupBy(words[0].alias("_word")).agg(F.collect_set(F.size(words)).alias("_lengths"))
    # Exploding the bare column would have Spark check its size first, and split every text again for that.
    tokens = F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))
    opened = (texts.select(*keys, F.col(tokens_col).alias("_tokens"), F.posexplode(tokens).alias("_pos", "_word"))
              .join(broadcast_if_small(openings, LEXICON_BROADCAST_ROWS), "_word"))
    grams = (opened.select(*keys, "_tokens", (F.col("_pos") + 1).alias("start"), F.explode("_lengths").alias("n_tokens"))
             .where(F.col("start") + F.col("n_tokens") - 1 <= F.size("_tokens"))
             .select(*keys, "start", "n_tokens", F.array_join(F.slice("_tokens", F.col("start"), F.col("n_tokens")), " ").alias("phrase")))
    return grams.join(broadcast_if_small(lex, LEXICON_BROADCAST_ROWS), "phrase", "inner")


def leftmost_longest(hits: DataFrame, keys: Sequence[str], rank: Sequence[str] = (),
                     longest: bool = True) -> DataFrame:
    """Keep non-overlapping hits, scanning each text left to right.

    At a position where hits start, the one with most tokens wins (the one
    with fewest when ``longest`` is false; then ``rank``, ascending); it is
    kept and the scan resumes after its last token; otherwise the scan
    moves one token on. The hits of a text are folded in that order,
    carrying the next free position.
    """
    others = [c for c in hits.columns if c not in keys and c not in ("start", "n_tokens", *rank)]
    value_cols = ["start", "n_tokens", *rank, *others]
    length = -F.col("n_tokens") if longest else F.col("n_tokens")
    per_text = hits.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "start", length.alias("_length"), *rank, "n_tokens", *others))).alias("hits"))
    item_type = per_text.schema["hits"].dataType
    start = F.struct(F.lit(0).alias("free"), F.array().cast(item_type).alias("kept"))
    kept = F.aggregate(
        "hits", start,
        lambda acc, h: F.when(
            h["start"] >= acc["free"],
            F.struct((h["start"] + h["n_tokens"]).alias("free"), F.concat(acc["kept"], F.array(h)).alias("kept")),
        ).otherwise(acc),
        lambda acc: acc["kept"])
    return per_text.select(*keys, F.explode(kept).alias("h")).select(*keys, *[F.col(f"h.{c}").alias(c) for c in value_cols])
