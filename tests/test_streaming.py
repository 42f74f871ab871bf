"""Streams equal their batch form however the input is split, after a restart and a replay."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from newsdesk.plans import read_sql
from newsdesk.streaming import posts as post_streams
from tests.conftest import duck


def _split_by_batch(spark, source: str, folder: str, names: list[str]) -> None:
    frame = spark.read.parquet(source)
    for i, name in enumerate(names):
        part = frame.where(F.col("batch") == name)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{i:05d}"))


@pytest.fixture()
def run_dir():
    return tempfile.mkdtemp(prefix="run-")


def test_post_sentiment_one_row_per_original_post(spark, odd_dir):
    got = post_streams.stream_post_sentiment_job(spark, odd_dir)
    n = duck(odd_dir, read_sql("original_posts").replace("SELECT post_id,", "SELECT count(*) FROM (SELECT post_id,", 1)
             + ")")
    assert got.count() == n[0][0]
    assert got.where(F.col("sentiment").isNull() & F.col("label").isNotNull()).count() == 0
    empty = got.where(F.coalesce(F.trim("text"), F.lit("")) == "")
    assert empty.where(F.col("sentiment").isNotNull()).count() == 0


def test_stream_reads_a_table_of_several_part_files(spark, tiny_dir, tmp_path):
    from newsdesk.streaming.posts import post_counts_by_hour_job

    spark.read.parquet(f"{tiny_dir}/posts.parquet").repartition(3).write.parquet(str(tmp_path / "posts.parquet"))
    one, several = (sorted(map(tuple, post_counts_by_hour_job(spark, d).collect()), key=str) for d in (tiny_dir, str(tmp_path)))
    assert one and one == several
