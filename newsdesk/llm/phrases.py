"""Find word pairs, triples and quadruples that belong together, per language.

Phrases are counted level by level. A phrase can only be frequent if the
phrase without its last word is, so each level's candidates are what follows
the frequent phrases of the level before, if it was seen often enough over
all languages. The candidates go to all tasks as tries, which follow every
place of a text at once and count each phrase per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.llm.hashing import UPPER, PrefixHashes, chunks, mix
from newsdesk.llm.phrase_trie import PhraseTrie
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

LONGEST = 4
#: Phrases in one trie, bytes of text looked at together, and sightings held before they are counted.
TRIE_PHRASES, TEXT_BYTES, HELD = 500_000, 1_000_000, 2_000_000
#: Bytes that end a piece of text, and bytes between words.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
GAPS = BREAKS | np.isin(np.arange(256), [0x20, 0x09])


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes in lower case, then start, end, hash and piece number of every word in them."""
    data = UPPER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], GAPS[data])).view(np.int8)))
    starts, ends = edge[0::2], edge[1::2]
    hashes = mix(PrefixHashes(data).of(starts, ends)).view(np.int64)
    return data, starts, ends, hashes, np.cumsum(BREAKS[data], dtype=np.int32)[starts]


def by_language(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Runs of texts in one language, of about ``TEXT_BYTES`` together; a longer text is a run of its own."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            for _, run in chunks(map(str.encode, texts), TEXT_BYTES):
                yield lang, run


def list_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(word, hash, lang, n)``: how often each word occurs, and per language (without a word) how many there are."""
    for lang, texts in by_language(batches):
        data, starts, ends, hashes, _ = words_of(texts)
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        data = data.tobytes()
        words = [data[i:j].decode() for i, j in zip(starts[first].tolist(), ends[first].tolist())]
        yield pd.DataFrame({"word": [*words, None], "hash": np.append(found, 0), "lang": [None] * len(words) + [lang],
                            "n": np.append(n, len(hashes))})


def summed(phrases: np.ndarray, following: np.ndarray) -> pd.DataFrame:
    """Sightings of a word after a phrase, counted."""
    order = np.argsort(mix(phrases.view(np.uint64) + mix(following.view(np.uint64))))
    phrases, following = phrases[order], following[order]
    new = np.ones(len(order), bool)
    new[1:] = (phrases[1:] != phrases[:-1]) | (following[1:] != following[:-1])
    first = np.flatnonzero(new)
    return pd.DataFrame({"id": phrases[first], "following": following[first], "lang": None,
                         "n": np.diff(np.append(first, len(order)))})


def follow(texts: DataFrame, candidates: DataFrame, length: int) -> DataFrame:
    """``(id, following, lang, n)``: counts of the candidates per language, and of the words that follow them."""
    rows = candidates.select("id", *(F.get("words", F.lit(i)).alias(f"word{i}") for i in range(length))).toPandas()
    rows = rows.to_numpy(np.int64)
    table = texts.sparkSession.sparkContext.broadcast((PhraseTrie(rows[:, 1:]), rows[:, 0]))
    go_on = length < LONGEST

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie, ids = table.value
        totals: dict[str, np.ndarray] = {}
        held, size = [], 0
        for lang, run in by_language(batches):
            *_, hashes, pieces = words_of(run)
            places, rows = trie.find(hashes, pieces)
            totals[lang] = totals.get(lang, 0) + np.bincount(rows, minlength=len(ids))
            if go_on:
                after = places + trie.length
                inside = after < len(hashes)
                inside[inside] = pieces[after[inside]] == pieces[places[inside]]
                held.append((ids[rows[inside]], hashes[after[inside]]))
                size += len(held[-1][0])
                if size >= HELD:
                    yield summed(*map(np.concatenate, zip(*held)))
                    held, size = [], 0
        if size:
            yield summed(*map(np.concatenate, zip(*held)))
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"id": ids[used], "following": None, "lang": lang, "n": total[used]})

    return texts.mapInPandas(count, "id long, following long, lang string, n long")


def frequent_phrases(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All phrases of up to ``LONGEST`` words with ``least`` occurrences in a language.

    Returns ``(id, words, lang, n)``, the texts ``(hash, word)`` of the words,
    and ``(lang, n)`` with the number of words in each language. Candidates
    are split over as many tries as they need, so a trie's size is bounded
    whatever the corpus; each trie meets all texts.
    """
    seen = materialize(texts.mapInPandas(list_words, "word string, hash long, lang string, n long")
                       .groupBy("word", "hash", "lang").agg(F.sum("n").alias("n"))
                       .where((F.col("n") >= least) | F.col("word").isNull()), "phrase-words")
    words, sizes = seen.where("word IS NOT NULL").select("hash", "word"), seen.where("word IS NULL").select("lang", "n")
    candidates = words.select(F.array("hash").alias("words"))
    counted = []
    for length in range(1, LONGEST + 1):
        candidates = materialize(candidates.select(F.xxhash64("words").alias("id"), "words"), "phrase-candidates")
        tries = max(1, ceil(candidates.count() / TRIE_PHRASES))
        found = None
        for part in range(tries):
            one = follow(texts, candidates.where(F.pmod("id", F.lit(tries)) == part), length)
            found = one if found is None else found.unionAll(one)
        found = materialize(found.groupBy("id", "following", "lang").agg(F.sum("n").alias("n"))
                            .where(F.col("n") >= least), "phrase-counts").join(candidates, "id")
        counted.append(found.where("following IS NULL").select("id", "words", "lang", "n"))
        candidates = (found.where("following IS NOT NULL").join(words.select(F.col("hash").alias("following")), "following")
                      .select(F.concat("words", F.array("following")).alias("words")))
    phrases = counted[0]
    for more in counted[1:]:
        phrases = phrases.unionAll(more)
    return materialize(phrases, "frequent-phrases"), words, sizes


def cohesion(a: Column, left: Column, right: Column) -> Column:
    """Twice the phrase's count over the counts of its two parts, in millionths, rounded down; exact beyond 64 bits."""
    wide = "decimal(20,0)"
    return F.call_function("div", F.lit(2_000_000).cast("decimal(10,0)") * a.cast(wide), (left + right).cast(wide))


def mine_phrases(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words keep together.

    A-Z count as a-z. Words are parted by spaces and tabs, and phrases don't
    reach over ``. , ; : ! ?`` or line ends. A phrase needs ``least``
    occurrences. It is cut in two where its parts are loosest; ``score``
    compares its count ``a`` with those of the parts, ``l`` and ``r``. A
    phrase inside a longer one that has ``covered`` percent of its count or
    more is left out. Returns ``(lang, rank, phrase, a, l, r, n, score)``,
    where ``n`` is the number of words in the language.

    Null texts count as empty, and a null language as ``und``. Repeated rows
    count as often as they occur; other columns are ignored.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    phrases, words, sizes = frequent_phrases(texts, least)
    known = phrases.select("id", "lang", "n")
    longer = phrases.where(F.size("words") > 1)

    cuts = longer.select("id", "words", "lang", F.col("n").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select("*", F.xxhash64(F.slice("words", F.lit(1), F.col("cut"))).alias("left_id"),
                       F.xxhash64(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut"))).alias("right_id"))
    scored = (cuts.join(known.select(F.col("id").alias("left_id"), "lang", F.col("n").alias("l")), ["left_id", "lang"])
              .join(known.select(F.col("id").alias("right_id"), "lang", F.col("n").alias("r")), ["right_id", "lang"])
              .withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))
              .groupBy("id", "lang").agg(F.first("words").alias("words"), F.first("a").alias("a"),
                                         F.min(F.struct("score", "cut", "l", "r")).alias("loosest")))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> "
                   "transform(sequence(1, size(words) - k + 1), i -> xxhash64(slice(words, i, k)))))")
    holders = (longer.where(F.size("words") > 2).select("lang", "n", F.explode(F.array_distinct(inner)).alias("id"))
               .groupBy("id", "lang").agg(F.max("n").alias("held")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    ranked = (scored.join(holders, ["id", "lang"], "left")
              .where(F.col("held").isNull() | (100 * F.col("held") < covered * F.col("a")))
              .select("id", "lang", "words", "a", "loosest.l", "loosest.r", "loosest.score")
              .withColumn("place", F.rank().over(best)).where(F.col("place") <= top).drop("place"))

    spelled = (ranked.select("id", "lang", F.posexplode("words").alias("at", "hash")).join(words, "hash")
               .groupBy("id", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("id", "lang", F.array_join("spelled.word", " ").alias("phrase")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (ranked.join(spelled, ["id", "lang"]).withColumn("rank", F.row_number().over(best).cast("long"))
            .where(F.col("rank") <= top).join(F.broadcast(sizes), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language in ``documents``."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
