"""Turn raw documents into tokenised training data, in five stages.

Each stage takes the documents that the one before it kept, and each but the
last returns documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.llm.byte_pairs import decode_tokens, default_ranks, encode_texts
from newsdesk.llm.line_templates import drop_recurring_lines
from newsdesk.llm.minhash import near_duplicates
from newsdesk.llm.mixing import DOMAIN, WEIGHTS, mix_sources
from newsdesk.llm.quality import THRESHOLD, score_quality, train_quality
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    trees = train_quality(docs, read_table(spark, sf_dir, "labels"))
    packed = docs.select(F.struct("*").alias("row"), "text")
    return score_quality(packed, trees).where(F.col("score") >= THRESHOLD).select("row.*")


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the licence lines, banners and other lines that recur across them."""
    return drop_recurring_lines(docs).select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose texts are at least 80% alike; rows that repeat an id are one document."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionAll(docs.where("doc_id IS NULL"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mix of half of all tokens, in which domains and languages have their target weights."""
    return mix_sources(docs, WEIGHTS, DOMAIN).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    ranks = default_ranks()
    coded = decode_tokens(encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_recurring_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.split()[0].lower())
    return STAGES[-1][1](spark, docs, sf_dir)
