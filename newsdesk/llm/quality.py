"""Document quality by gradient-boosted trees over statistics of the text.

Executors turn each text into a few numbers. The trees are fitted on a
bounded sample of labelled documents, from histograms of binned values, and
kept as flat arrays: a batch of documents walks down all trees at once, one
array operation per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.hashing import SPACES, PrefixHashes, chunks
from newsdesk.sources.tables import read_table

BINS, DEPTH, TREES, RATE = 64, 4, 60, 0.2
#: Most labelled documents that the fit reads.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3

_byte = np.arange(256)
_classes = {
    "upper": (_byte >= 65) & (_byte <= 90),
    "lower": (_byte >= 97) & (_byte <= 122),
    "digit": (_byte >= 48) & (_byte <= 57),
    "space": SPACES,
    "stop": np.isin(_byte, list(b".,;:?'\"")),
    "mark": np.isin(_byte, list(b"!#$%&*|<>{}[]\\^~=+_@/")),
    "wide": _byte >= 128,
    "line": _byte == 10,
}


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """One row of numbers per text: sizes, shares of byte classes, and how much its words repeat."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    size = np.maximum(ends - starts - 1, 1)
    columns = [np.log1p(ends - starts - 1)]
    for name, members in _classes.items():
        found = np.add.reduceat(members[data].astype(np.int64), starts)
        columns.append((found - 1 if name in ("space", "line") else found) / size)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], SPACES[data])).view(np.int8)))
    words = PrefixHashes(data).of(edge[0::2], edge[1::2])
    lengths = edge[1::2] - edge[0::2]
    bounds = np.searchsorted(edge[0::2], np.concatenate((starts, ends[-1:])))
    repeated = np.concatenate(([False], words[1:] == words[:-1]))
    pairs = words * np.uint64(3) + np.concatenate((words[1:], words[:1]))
    marked = _classes["mark"][data[edge[1::2] - 1]]
    rest = np.zeros((len(texts), 8))
    for row, a, b in zip(rest, bounds[:-1].tolist(), bounds[1:].tolist()):
        if b > a:
            _, counts = np.unique(words[a:b], return_counts=True)
            row[:] = (np.log1p(b - a), lengths[a:b].mean(), lengths[a:b].std(), len(counts) / (b - a) ** 0.8,
                      counts.max() / (b - a), repeated[a + 1:b].mean() if b - a > 1 else 0,
                      len(np.unique(pairs[a:b])) / (b - a), marked[a:b].mean())
    return np.column_stack([*columns, rest])


@dataclass
class Trees:
    """Complete trees as arrays: row t holds the splits of tree t in level order, and its leaves."""
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            tree = np.arange(len(self.feature))
            at = np.zeros((len(rows), len(tree)), np.int64)
            for _ in range(DEPTH):
                value = np.take_along_axis(rows, self.feature[tree, at], axis=1)
                at = 2 * at + 1 + (value > self.cut[tree, at])
            total = total + self.leaf[tree, at - (2**DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boost trees of fixed depth on the log loss; each split is the best over all features' bins.

    Without rows, or with one label only, the score is that of a constant.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    feature, cut, leaf = [], [], []
    if 0 < labels.sum() < len(labels):
        cuts = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
        binned = np.column_stack([np.searchsorted(c, x, side="left") for c, x in zip(cuts.T, rows.T)])
        cuts = np.vstack([cuts, np.full(rows.shape[1], np.inf)])
        slots = binned + np.arange(rows.shape[1]) * BINS
        total = np.full(len(rows), base)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = labels - chance, chance * (1 - chance)
            at = np.zeros(len(rows), np.int64)
            features, places = np.zeros(2**DEPTH - 1, np.int64), np.full(2**DEPTH - 1, np.inf)
            for level in range(DEPTH):
                first, nodes = 2**level - 1, 2**level
                where = ((at - first)[:, None] * (rows.shape[1] * BINS) + slots).ravel()
                shape = (nodes, rows.shape[1], BINS)
                g, h = (np.bincount(where, np.repeat(x, rows.shape[1]), nodes * rows.shape[1] * BINS).reshape(shape)
                        .cumsum(axis=2) for x in (slope, bend))
                g_all, h_all = g[:, :, -1:], h[:, :, -1:]
                gain = g**2 / (h + 1) + (g_all - g)**2 / (h_all - h + 1) - g_all**2 / (h_all + 1)
                gain[(h < 2) | (h_all - h < 2)] = 0
                best = gain.reshape(nodes, -1).argmax(axis=1)
                f, b = best // BINS, np.where(gain.reshape(nodes, -1).max(axis=1) > 0, best % BINS, BINS - 1)
                features[first:first + nodes], places[first:first + nodes] = f, cuts[b, f]
                own = at - first
                at = 2 * at + 1 + (binned[np.arange(len(rows)), f[own]] > b[own])
            at -= 2**DEPTH - 1
            values = RATE * np.bincount(at, slope, 2**DEPTH) / (np.bincount(at, bend, 2**DEPTH) + 1)
            total += values[at]
            feature.append(features), cut.append(places), leaf.append(values)
    return Trees(np.array(feature), np.array(cut), np.array(leaf), base)


def _statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, run in chunks(t.encode() for t in batch["text"]):
            yield pd.DataFrame({"quality": batch["quality"].iloc[first:first + len(run)].array,
                                "statistics": list(text_statistics(run))})


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``max_rows`` documents with a label in ``labels`` (``doc_id``, ``quality``).

    Of more labelled documents, those with the smallest hashes of their ids
    are read. Ids whose CRC-32 is divisible by five are held out. Null labels
    are left out, null texts count as empty.
    """
    chosen = (labels.where("quality IN (0, 1) AND crc32(cast(doc_id AS string)) % 5 <> 0")
              .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("quality", "text")
             .mapInPandas(_statistics, "quality int, statistics array<double>").limit(max_rows).toPandas())
    if found.empty:
        return fit_trees(np.zeros((0, 1)), np.zeros(0))
    return fit_trees(np.stack(found["statistics"]), found["quality"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """Add ``score``, from 0 to 1, to every row of ``docs``, by its whole ``text`` alone; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [trees.score(text_statistics(run)) for _, run in chunks(t.encode() for t in texts)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn("score", score(F.coalesce("text", F.lit(""))))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, and whether its label was held out from the fit."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id", F.expr("coalesce(crc32(cast(doc_id AS string)) % 5 = 0, false)").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
