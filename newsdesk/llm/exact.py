"""Exact duplicates of whole texts, combined in stages so that no group of copies meets in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16,
                     digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Group documents whose texts are equal after lower-casing A-Z; the largest id of a group stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every
    input row. Copies are combined three times: within each task, then
    within each of ``salts`` parts of a digest's rows, then over the parts.
    Every stage groups by the text itself as well as its ``digest``, so texts
    whose digests collide stay apart. A group of any size reaches the last
    stage as at most ``salts`` rows.

    Null texts count as empty. Rows that repeat both id and text are all
    marked like the row that stays. A row without an id stays only if no row
    of its group has one; ``keep_id`` is then null. Other columns are ignored.
    """
    text = F.translate(F.coalesce(F.col(text_column), F.lit("")), UPPER_CASE, LOWER_CASE)
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("body")).withColumn("digest", digest(F.col("body")))
    parts = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
             .groupBy("digest", "salt", "body")
             .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    groups = (parts.groupBy("digest", "body")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
              .withColumn("text_sha256", F.sha2("body", 256)))
    # The groups are settled by their texts; a member then finds its own by the hashes alone.
    groups = materialize(groups.drop("body"), "text-groups")
    return (rows.select("doc_id", "digest", F.sha2("body", 256).alias("text_sha256"))
            .join(groups, ["digest", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
                    "text_sha256"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal ``documents``, with the row of each that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
