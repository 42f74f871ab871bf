"""Cut out long passages that occur more than once, in one document or in many.

A passage of 400 bytes is a window. Each window is found by its anchor, the
200 bytes within it whose hash is least: equal windows have equal anchors at
the same place. Anchors that occur once rule out their windows, which is most
of the text. Where an anchor recurs with the same text all around it, its
windows recur as well. What is left are the edges of repeated passages: their
texts are gathered by anchor and their suffixes sorted, and a suffix that
shares 400 bytes with its neighbour is a repeated window. Where an anchor has
too many surroundings for that, each of its windows is counted by its digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.hashing import PrefixHashes, chunks, mix
from newsdesk.llm.suffix_sort import Suffixes
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

SORTED_PIECES, CROWDED = 4_000, 1_000


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def anchors_of(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: text number, anchor hash, digest of its surroundings, place, first and last window.

    Places are counted from the start of the text. An anchor stands for the
    run of windows in which it is the least.
    """
    size = window // 2
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    inside = np.concatenate([np.arange(s, e - window + 1) for s, e in zip(starts, ends)])
    if not len(inside):
        return tuple(np.zeros(0, object if i == 2 else np.int64) for i in range(6))
    hashes = PrefixHashes(data)
    at = np.arange(len(data) - size + 1)
    grams = hashes.of(at, at + size)
    bits = np.uint64(len(data).bit_length())
    ranked = (mix(grams) >> bits << bits) | at.astype(np.uint64)
    place = (sliding_least(ranked, window - size + 1)[inside] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.searchsorted(ends, inside, side="right")
    new = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (text[1:] != text[:-1]))))
    last = np.concatenate((new[1:], [len(inside)])) - 1
    place, text = place[new], text[new]
    left = np.maximum(starts[text], place - (window - size))
    right = np.minimum(ends[text], place + window)
    around = np.array([hashlib.blake2b(b"%d " % (p - a) + joined[a:b], digest_size=16).digest()
                       for p, a, b in zip(place.tolist(), left.tolist(), right.tolist())], object)
    base = starts[text]
    return text, grams[place].view(np.int64), around, place - base, inside[new] - base, inside[last] - base


def repeated_offsets(pieces: pd.DataFrame, window: int) -> pd.DataFrame:
    """For each piece, the runs of its windows that other pieces of its group share.

    A piece is text around an anchor: ``left`` bytes lie before it, and its
    windows start ``low`` to ``high`` bytes before it. Windows at the same
    distance from the anchor form one list of suffixes to sort.
    """
    texts = pieces["text"].tolist()
    sizes = np.array([len(t) for t in texts])
    base = np.cumsum(sizes) - sizes
    left = pieces["left"].to_numpy()
    low = np.maximum(pieces["low"].to_numpy(), window - (sizes - left))
    high = np.minimum(pieces["high"].to_numpy(), left)
    count = np.maximum(high - low + 1, 0)
    piece = np.repeat(np.arange(len(texts)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[piece]
    group = pd.factorize(pieces["group"])[0][piece]
    lists = group * (window + 1) + offset
    order = np.argsort(lists, kind="stable")
    found = np.zeros(len(piece), bool)
    found[order] = Suffixes(np.frombuffer(b"".join(texts), np.uint8), window).repeated(
        (base[piece] + left[piece] - offset)[order], lists[order])
    piece, offset = piece[found], offset[found]
    edge = np.concatenate(([True], (np.diff(piece) != 0) | (np.diff(offset) != 1), [True])) if len(piece) else np.zeros(1, bool)
    first, last = np.flatnonzero(edge[:-1]), np.flatnonzero(edge[1:])
    rows = pieces.iloc[piece[first]]
    place = rows["place"].to_numpy()
    return pd.DataFrame({"doc_id": rows["doc_id"].array, "row_key": rows["row_key"].array,
                         "low": place - offset[last], "high": place - offset[first]})


def cut_repeated_text(docs: DataFrame, window: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte that lies in a string of ``window`` bytes which also starts elsewhere.

    Texts are read whole, as UTF-8 bytes, and repeats are judged on the input:
    all occurrences go, within one text or across texts, overlapping ones
    included. Returns a row per input row: ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and
    ``kept``, the remaining bytes. Null texts count as empty. Texts shorter
    than the window lose nothing. Rows that repeat an id and text are
    occurrences of their own, so a long text that two rows hold goes from both.

    The surroundings of an anchor meet in one task only if there are a thousand
    at most. The windows of any other anchor are counted one by one, by a
    128-bit digest of their bytes, so a passage that a large part of all
    documents quotes is dealt over all tasks.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, run in chunks(t.encode() for t in batch["text"]):
                text, *columns = anchors_of(run, window)
                rows = batch.iloc[first + text]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "row_key": rows["row_key"].array}
                                   | dict(zip(("anchor", "around", "place", "low", "high"), columns)))

    spots = materialize(texts.mapInPandas(
        find_anchors, f"doc_id {kind}, row_key long, anchor long, around binary, place int, low int, high int"), "anchors")
    again = materialize(spots.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    spots = materialize(spots.join(again, "anchor"), "anchor-places")
    kinds = spots.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row_key", "place")).alias("one"))
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    spots = materialize(spots.join(kinds.join(crowds, "anchor"), ["anchor", "around"]).select(
        "doc_id", "row_key", "anchor", "place", "low", "high", "n", "kinds",
        F.struct("doc_id", "row_key", "place").eqNullSafe(F.col("one")).alias("stands")), "anchor-kinds")

    compared = (spots.where("kinds > 1 AND stands").groupBy("doc_id", "row_key")
                .agg(F.collect_set(F.struct("anchor", "place", "low", "high", "kinds")).alias("spots")))
    marked = spots.select("doc_id", "row_key").distinct().join(
        compared.withColumnRenamed("doc_id", "d").withColumnRenamed("row_key", "k"),
        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row_key") == F.col("k")), "left").drop("d", "k")
    joined = texts.join(marked.select(F.col("doc_id").alias("d"), F.col("row_key").alias("k"), "spots", F.lit(True).alias("marked")),
                        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row_key") == F.col("k")), "left").drop("d", "k")
    held = materialize(joined.where("marked").drop("marked"), "texts-with-repeats")

    def cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reach = window - window // 2
        for batch in batches:
            out = []
            for doc_id, row_key, text, found in batch[["doc_id", "row_key", "text", "spots"]].itertuples(index=False):
                data = text.encode()
                for spot in found:
                    if spot["kinds"] <= CROWDED:
                        place = spot["place"]
                        left = min(place, reach)
                        out.append((doc_id, row_key, spot["anchor"], place, left, 0, reach, data[place - left:place + window]))
            yield pd.DataFrame(out, columns=["doc_id", "row_key", "group", "place", "left", "low", "high", "text"])

    def crowded_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, row_key, text, found in batch[["doc_id", "row_key", "text", "spots"]].itertuples(index=False):
                data = text.encode()
                starts = [at for spot in found if spot["kinds"] > CROWDED for at in range(spot["low"], spot["high"] + 1)]
                if starts:
                    yield pd.DataFrame({"doc_id": pd.Series([doc_id] * len(starts), dtype=batch["doc_id"].dtype),
                                        "row_key": row_key, "low": starts, "high": starts,
                                        "digest": [hashlib.blake2b(data[at:at + window], digest_size=16).digest() for at in starts]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            while len(waiting) > SORTED_PIECES:
                groups = waiting["group"].to_numpy()
                ends = np.flatnonzero(groups[1:] != groups[:-1]) + 1
                if not len(ends):
                    break
                end = ends[max(0, np.searchsorted(ends, SORTED_PIECES, side="right") - 1)]
                yield repeated_offsets(waiting.iloc[:end], window)
                waiting = waiting.iloc[end:]
        if waiting is not None and len(waiting):
            yield repeated_offsets(waiting, window)

    spotted = held.where("spots IS NOT NULL")
    pieces = spotted.mapInPandas(
        cut_pieces, f"doc_id {kind}, row_key long, group long, place int, left int, low int, high int, text binary")
    edges = pieces.repartition("group").sortWithinPartitions("group").mapInPandas(
        compare, f"doc_id {kind}, row_key long, low int, high int")
    crowded = spotted.where(F.exists("spots", lambda x: x["kinds"] > CROWDED)).mapInPandas(
        crowded_windows, f"doc_id {kind}, row_key long, low int, high int, digest binary")
    equal = crowded.groupBy("digest").count().where("count > 1").select("digest")
    runs = (spots.where("n > 1").select("doc_id", "row_key", "low", "high").unionAll(edges)
            .unionAll(crowded.join(equal, "digest", "left_semi").drop("digest")))
    runs = materialize(runs.groupBy("doc_id", "row_key").agg(F.collect_set(F.struct("low", "high")).alias("runs")),
                       "repeated-runs")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, found in batch[["doc_id", "text", "runs"]].itertuples(index=False):
                data, kept, at, spans = text.encode(), [], 0, 0
                for low, high in sorted((r["low"], r["high"]) for r in (found if found is not None else ())):
                    if low > at or not spans:
                        kept.append(data[at:low])
                        spans += 1
                    at = max(at, high + window)
                rest = b"".join([*kept, data[at:]])
                out.append((doc_id, len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    result = f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    runs = runs.select(F.col("doc_id").alias("d"), F.col("row_key").alias("k"), "runs")
    changed = (held.select("doc_id", "row_key", "text")
               .join(runs, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row_key") == F.col("k")), "left")
               .select("doc_id", "text", "runs").mapInPandas(cut, result))
    whole = joined.where("marked IS NULL").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.encode("text", "UTF-8").alias("kept"))
    return whole.unionAll(changed)


def cut_repeated_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of ``documents`` loses when passages of 400 bytes that recur are cut out."""
    return cut_repeated_text(read_table(spark, tables_dir, "documents")).drop("kept")
