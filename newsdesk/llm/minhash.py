"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Under each of 256 random
orders of all shingles, two sets have the same least shingle with a chance
equal to their Jaccard similarity. The least values serve twice:

* groups of whole values make band keys; documents that share a key are
  candidates. Groups are as long as they can be while a pair at the wanted
  similarity shares no key less than once in 20,000 times;
* the two low bits of every value are packed into eight longs. The share of
  equal bit pairs, corrected for the quarter that agree by chance, estimates
  the similarity, so most candidates are settled by counting bits.

Candidates that the estimate doesn't rule out are confirmed on the full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil, log, log1p, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.components import connected_components
from newsdesk.llm.hashing import chunks, mix, shingle_sets
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

HASHES, MISSED = 256, 1 / 20_000
#: Members outside a bucket's largest part from which on only those that share a rare shingle are compared.
CROWDED = 1000
LONGS = HASHES * 2 // 64
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)
FACTORS = _random.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BAND_FACTORS = _random.integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def band_shape(similarity: float) -> tuple[int, int]:
    """Number of bands and values in each: the longest bands that miss few pairs of this similarity."""
    def bands(rows: int) -> int:
        return ceil(log(MISSED) / log1p(-similarity**rows)) if similarity < 1 else 1

    rows = max((r for r in range(1, 33) if r * bands(r) <= HASHES), default=1)
    return min(bands(rows), HASHES), rows


def least_values(sets: list[np.ndarray]) -> np.ndarray:
    """One row per non-empty set with its least value under each order."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat((values ^ flip) * factor, starts)
                     for flip, factor in zip(FLIPS, FACTORS)], axis=1)


def sketches(least: np.ndarray, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and packed low bits of each row of least values."""
    used = bands * rows
    scaled = (least[:, :used].astype(np.uint64) * BAND_FACTORS[:used]).reshape(-1, bands, rows)
    keys = mix(scaled.sum(axis=2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
    low = (least & np.uint32(3)).astype(np.uint64).reshape(-1, LONGS, 32)
    packed = (low << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    return keys.view(np.int64), packed.view(np.int64)


def sign_documents(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """``(id, n, set_key, bands, bits)`` per row of ``(id, text)``; no bands for an empty set."""
    shape = band_shape(similarity)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in chunks(t.encode() for t in batch["text"]):
                sets = shingle_sets(run, words)
                full = [i for i, s in enumerate(sets) if len(s)]
                bands, bits = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, k, p in zip(full, *sketches(least_values([sets[i] for i in full]), *shape)):
                        bands[i], bits[i] = k, p
                yield pd.DataFrame({
                    "id": batch["id"].iloc[first:first + len(run)].array,
                    "n": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                    "bands": bands, "bits": bits})

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(sign, f"id {kind}, n long, set_key binary, bands array<long>, bits array<long>")


def may_be_similar(similarity: float) -> Column:
    """Whether ``a_bits`` and ``b_bits`` agree as often as similar sets do.

    Two sets of similarity s agree in s + (1 - s) / 4 of their bit pairs on
    average; four and a half standard deviations are allowed below that.
    """
    share = similarity + (1 - similarity) / 4
    least = int(HASHES * share - 4.5 * sqrt(HASHES * share * (1 - share)))
    differing = sum(
        (F.bit_count(_either_bit(F.col("a_bits")[i].bitwiseXOR(F.col("b_bits")[i]))) for i in range(LONGS)),
        F.lit(0))
    return differing <= HASHES - least


def _either_bit(differences: Column) -> Column:
    """One set bit for each bit pair that holds any."""
    return differences.bitwiseOR(F.shiftright(differences, 1)).bitwiseAND(F.lit(0x5555555555555555))


def full_sets(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``(id, shingles)`` with the whole shingle set of each of ``ids``, written once."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in chunks(t.encode() for t in batch["text"]):
                yield pd.DataFrame({"id": batch["id"].iloc[first:first + len(run)].array,
                                    "shingles": [s.view(np.int64) for s in shingle_sets(run, words)]})

    kind = texts.schema["id"].dataType.simpleString()
    held = texts.join(materialize(ids.distinct(), "minhash-compared"), "id")
    return materialize(held.mapInPandas(build, f"id {kind}, shingles array<long>").dropDuplicates(["id"]), "minhash-sets")


def are_similar(percent: int) -> Column:
    """Whether ``a_set`` and ``b_set`` meet ``100 * intersection >= percent * union``."""
    both = F.size(F.array_intersect("a_set", "b_set"))
    return (100 + percent) * both >= percent * (F.size("a_set") + F.size("b_set"))


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose full shingle sets are similar."""
    return (pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("b_set")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("a_set")), "a")
            .where(are_similar(percent)).select("a", "b"))


def sides(rows: DataFrame, *shared: str) -> list[DataFrame]:
    """``rows`` twice, for a join with itself: all columns but the shared ones start with ``a_`` and ``b_``."""
    return [rows.select(*shared, *(F.col(c).alias(f"{side}_{c}") for c in rows.columns if c not in shared)) for side in "ab"]


def pairs_by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one bucket's members in different parts that can be similar, without trying all pairs.

    With every set in order from the bucket's rarest shingle to its most
    common, two similar sets meet in their first places: of n shingles, the
    larger set's first n - percent% n + 1, and fewer of the smaller one's. So
    documents that only share a template never meet, however many they are.
    No similar pair is missed.
    """
    known = ["band", "id", "part", "outside", "bits"]
    held = (members.select(*known).join(sets, "id")
            .select(*known, F.size("shingles").alias("n"), F.explode("shingles").alias("shingle")))
    seen = held.groupBy("band", "shingle").agg(F.count("*").alias("seen")).where("seen > 1")
    shared = F.sort_array(F.collect_list(F.struct("seen", "shingle")))
    ranked = (held.join(seen, ["band", "shingle"]).groupBy(*known, "n").agg(shared.alias("shared"))
              # shingles that no other member has come first and meet nothing
              .select(*known, "n", (F.col("n") - F.size("shared")).alias("alone"), F.posexplode("shared").alias("at", "x"))
              .select(*known, "n", (F.col("alone") + F.col("at")).alias("at"), F.col("x.shingle").alias("shingle"))
              .where(F.col("at") <= F.col("n") - F.ceil(F.col("n") * percent / 100)))
    ranked = materialize(ranked, "minhash-rare-shingles")
    a, b = sides(ranked, "band", "shingle")
    a = a.where(F.col("a_at") <= F.col("a_n") - F.ceil(F.col("a_n") * 2 * percent / (100 + percent) - 1e-9))
    met = a.where("a_outside").join(b, ["band", "shingle"]).unionAll(
        a.where("NOT a_outside").join(b.where("b_outside"), ["band", "shingle"]))
    return (met.where((F.struct("a_n", "a_id") < F.struct("b_n", "b_id")) & (F.col("a_part") != F.col("b_part"))
                      & (100 * F.col("a_n") >= percent * F.col("b_n")) & may_be_similar(percent / 100))
            .select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row;
    ``component_id`` is the smallest id that links reach, and the row that
    bears it is kept. Rows with the same set are one representative before
    any comparison, so a group of copies of any size costs as much as one
    document. Each bucket's members are first compared with the bucket's
    leader, the one that meets most others over all buckets (of edited
    copies, their original). Only members that this leaves in different
    components are then compared with each other: those outside a bucket's
    largest component with all members, or, if they are more than
    ``CROWDED``, with those that share a rare shingle. So no similar pair goes untested, and
    neither near copies nor documents from one template are expanded into
    all their pairs.

    Null texts and texts without words link with nothing. A row without an
    id has no component and is kept. Rows that repeat an id belong to one
    document: their groups are joined. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    signed = materialize(sign_documents(texts, words, percent / 100), "minhash-signatures")
    usable = signed.where("id IS NOT NULL AND n > 0")
    classes = materialize(
        usable.groupBy("set_key").agg(F.min_by(F.struct("id", "bands", "bits"), "id").alias("r")).select("set_key", "r.*"),
        "minhash-classes")
    bits = classes.select("id", "bits")
    members = classes.select(F.posexplode("bands").alias("place", "band"), "id")
    sizes = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(members.join(sizes, "band"), "minhash-buckets")
    company = members.groupBy("id").agg(F.sum("size").alias("met"))
    members = members.join(company, "id")
    leaders = members.groupBy("band").agg(F.max_by("id", F.struct("met", "id")).alias("a"))
    members = materialize(members.join(leaders, "band").drop("met"), "minhash-buckets")

    pairs = materialize(
        members.where("id <> a").select("a", F.col("id").alias("b")).distinct()
        .join(bits.select(F.col("id").alias("a"), F.col("bits").alias("a_bits")), "a")
        .join(bits.select(F.col("id").alias("b"), F.col("bits").alias("b_bits")), "b")
        .where(may_be_similar(percent / 100)).select("a", "b"), "minhash-pairs")
    sets = full_sets(texts, members.select("id"), words)
    found = materialize(similar_pairs(pairs, sets, percent), "minhash-links")

    rest = (members.where("size > 2").join(connected_components(found), "id", "left")
            .select("band", "id", "place", F.coalesce("component_id", "id").alias("part")))
    parts = rest.groupBy("band", "part").agg(F.count("*").alias("held"))
    mixed = (parts.groupBy("band").agg(F.max_by("part", F.struct("held", "part")).alias("main"),
                                       (F.sum("held") - F.max("held")).alias("outsiders")).where("outsiders > 0"))
    rest = materialize(rest.join(mixed, "band").join(classes.select("id", "bits", "bands"), "id")
                       .select("band", "id", "part", "outsiders", (F.col("part") != F.col("main")).alias("outside"), "bits",
                               F.slice("bands", F.lit(1), F.col("place")).alias("earlier")), "minhash-open-buckets")
    few = rest.where(F.col("outsiders") <= CROWDED).join(sets.withColumnRenamed("shingles", "set"), "id")
    a, b = sides(few, "band")
    near = (a.where("a_outside").join(b, "band")
            .where((F.col("a_part") != F.col("b_part")) & may_be_similar(percent / 100)
                   & ~F.arrays_overlap("a_earlier", "b_earlier") & are_similar(percent))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    many = pairs_by_rare_shingles(rest.where(F.col("outsiders") > CROWDED), sets, percent).distinct()
    found = found.unionAll(near).unionAll(similar_pairs(many, sets, percent))
    same_set = usable.join(classes.select("set_key", F.col("id").alias("a")), "set_key").select("a", F.col("id").alias("b"))
    groups = connected_components(found.unionAll(same_set))
    return (signed.select("id", "n").join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of ``documents`` whose sets of three-word shingles are at least 85% alike."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, percent=85)
