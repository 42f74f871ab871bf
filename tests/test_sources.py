"""Readers and writers: typed delimited text, whole-line patterns, feature rows, JSON-lines articles."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.operators.relational import matches_text, project_columns
from newsdesk.plans.exports import article_json_lines
from newsdesk.sources.articles import read_articles_json
from newsdesk.sources.delimited import (
    feature_matrix,
    pattern_records,
    read_delimited,
    write_key_value_text,
)

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])


def _write_lines(lines: list[str]) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_delimited_rows_and_rejects(spark):
    # Review lines are made up for the test.
    folder = _write_lines(["r1::u1::b1::4.0", "r2::u2::b1::five", "r3::u3::b2", "r4::u4::b2::3::extra", "r5::u5::b3::"])
    good, bad = read_delimited(spark, folder, REVIEW)
    assert sorted(tuple(r) for r in good.collect()) == [("r1", "u1", "b1", 4.0), ("r5", "u5", "b3", None)]
    reasons = {r.line.split("::")[0]: r.reject_reason for r in bad.collect()}
    assert reasons == {"r2": "bad stars", "r3": "expected 4 fields, found 3", "r4": "expected 4 fields, found 5"}


def test_write_then_read_key_value(spark, small_dir):
    frame = spark.read.parquet(f"{small_dir}/reviews.parquet").select("business_id", "stars").limit(50)
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "kv")
    write_key_value_text(frame, folder, "business_id", ["stars"])
    back = spark.read.text(folder).select(F.split("value", "\t").alias("p")).select(
        F.col("p")[0].alias("business_id"), F.when(F.col("p")[1] != "", F.col("p")[1].cast("double")).alias("stars"))
    assert back.exceptAll(frame).count() == 0 and frame.exceptAll(back).count() == 0


def test_pattern_records_are_greedy(spark):
    lines = spark.createDataFrame([("a::b::c::4",), ("x::y::z::w::5",), ("bad",)], "line string")
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
                           T.StructField("c", T.StringType()), T.StructField("n", T.IntegerType())])
    got = sorted(tuple(r) for r in pattern_records(lines, r"^(.*)::(.*)::(.*)::(.*)$", schema).collect())
    assert got == [("a", "b", "c", 4), ("x::y", "z", "w", 5)]


def test_feature_matrix_lines(spark):
    lines = spark.createDataFrame([("7 0 4 0 5",), ("8 1.5 x",)], "line string")
    got = {r.item_id: r.features for r in feature_matrix(lines).collect()}
    assert got == {"7": [0.0, 4.0, 0.0, 5.0], "8": [1.5, None]}


def test_articles_json_round_trip(spark, odd_dir):
    articles = spark.read.parquet(f"{odd_dir}/articles.parquet")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-"), "lines")
    article_json_lines(articles).select("value").write.text(folder)
    with open(os.path.join(folder, "extra.txt"), "w", encoding="utf-8") as f:
        f.write("# header\n{\"broken\": \n\n")
    good, bad = read_articles_json(spark, folder)
    assert good.exceptAll(articles.select(*good.columns)).count() == 0
    assert articles.select(*good.columns).exceptAll(good).count() == 0
    assert bad.count() == 1


def test_filters_and_projection(spark):
    frame = spark.createDataFrame([("1 Elm, Palo Alto, CA", " 4 "), ("2 Oak, East Palo Alto, CA", "x"), (None, "3")],
                                  "addr string, stars string")
    got = [r.addr for r in frame.where(matches_text("addr", ".*, CA", ".*Palo Alto, CA")).collect()]
    assert got == []
    got = [r.addr for r in frame.where(matches_text("addr", ".*Palo Alto, CA")).collect()]
    assert len(got) == 2
    typed = project_columns(frame, {"address": "addr", "rating": "stars:double"}).collect()
    assert [r.rating for r in typed] == [4.0, None, 3.0]
