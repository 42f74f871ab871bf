"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "businesses", "reviews", "rating_lines", "movies", "item_features", "posts",
    "articles", "actors", "agents", "verbs", "discards", "issues",
    "documents", "labels", "pages", "embeddings",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``.

    Parquet keeps its schema, and Catalyst prunes unread columns and pushes
    filters into the scan, so callers select what they need.
    """
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread ``df`` over the cluster's cores when it arrives in fewer partitions.

    Used before CPU-heavy work per row (tokenising long texts, folding parse
    trees). A table stored as a few large files would otherwise be processed
    by a few tasks; an input already split into many partitions is left as
    it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
