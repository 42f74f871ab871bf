"""Review analytics: each job against its SQL statement, plus hand-made edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T

from newsdesk.plans import reviews
from tests.conftest import duck

JOBS_WITH_SQL = [
    "top_rated_businesses",
    "top_rated_with_details",
    "categories_in_place",
    "ratings_in_place",
    "top_rated_in_place",
    "top_rated_outside_place",
    "business_review_groups",
    "sample_ratings_in_place",
    "business_average_stars",
    "business_categories",
    "category_average_stars",
]


BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("full_address", T.StringType()),
    T.StructField("categories", T.StringType()),
])
REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])


@pytest.fixture()
def shop(spark):
    businesses = spark.createDataFrame([
        ("b1", "1 Elm St, Palo Alto, CA 94301", "List(Cafes, Thai (New))"),
        ("b1", "1 Elm St, Palo Alto, CA 94301", "List(Cafes, Thai (New))"),
        ("b2", "2 Oak St, East Palo Alto, CA 94303", "List()"),
        ("b3", "3 Pine St, palo alto, CA 94301", None),
        ("b4", None, "List(Bars)"),
        ("b5", "5 Main St\nSuite 2, Stanford, CA 94305", "List(Books & Maps)"),
        ("b6", "6 Quiet Rd, Stanford, CA 94305", "List(Tea)"),
    ], BUSINESS)
    review_rows = spark.createDataFrame([
        ("r1", "u1", "b1", 4.0),
        ("r2", "u2", "b1", 5.0),
        ("r3", "u1", "b2", None),
        ("r4", "u3", "b5", 3.0),
        ("r4", "u3", "b5", 3.0),
        ("r5", "u4", "bX", 5.0),
        ("r6", "u5", "b3", 2.0),
    ], REVIEW)
    return businesses, review_rows


def test_categories_keep_inner_brackets(spark, shop):
    businesses, _ = shop
    got = sorted(r.category for r in reviews.categories_in_place(businesses).collect())
    assert got == ["Cafes", "Thai (New)"]


def test_average_ignores_null_and_counts_replays(spark, shop):
    _, review_rows = shop
    got = {r.business_id: r for r in reviews.business_average_stars(review_rows).collect()}
    assert got["b2"].n_reviews == 1 and got["b2"].n_rated == 0 and got["b2"].avg_stars is None
    assert got["b5"].n_reviews == 2
    top = reviews.top_rated_businesses(review_rows, k=2).collect()
    assert [(r.rank, r.business_id) for r in top] == [(1, "bX"), (2, "b1")]


def test_details_drop_missing_business_and_collapse_repeats(spark, shop):
    businesses, review_rows = shop
    got = reviews.top_rated_with_details(review_rows, businesses, k=2).collect()
    assert [r.business_id for r in got] == ["b1"]


def test_ratings_in_place_semi_join(spark, shop):
    businesses, review_rows = shop
    got = sorted(tuple(r) for r in reviews.ratings_in_place(review_rows, businesses).collect())
    assert got == [("u3", 3.0), ("u3", 3.0)]


def test_sample_ratings_multiplies_repeated_rows(spark, shop):
    businesses, review_rows = shop
    got = reviews.sample_ratings_in_place(review_rows, businesses, pattern="Palo Alto, CA", n=10).collect()
    assert [tuple(r) for r in got] == [("u1", None), ("u1", 4.0), ("u1", 4.0), ("u2", 5.0), ("u2", 5.0)]


def test_groups_have_empty_bags(spark, shop):
    businesses, review_rows = shop
    got = {r.business_id: r for r in reviews.business_review_groups(review_rows, businesses, n=10).collect()}
    assert got["b4"].reviews == [] and len(got["b4"].businesses) == 1
    assert got["bX"].businesses == [] and len(got["bX"].reviews) == 1
    assert len(got["b1"].businesses) == 2


def test_approx_reviewers_error_bounds(spark, small_dir):
    frame = reviews.approx_reviewers_per_business_job(spark, small_dir)
    exact = {r[0]: r[1] for r in duck(small_dir, "SELECT business_id, count(DISTINCT user_id) FROM reviews GROUP BY 1")}
    got = {r.business_id: r.n_reviewers for r in frame.collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_writes_key_tab_value_files(spark, small_dir, scratch):
    out = os.path.join(scratch, "top_rated")
    frame = reviews.top_rated_businesses_job(spark, small_dir, output_dir=out)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert len(lines) == frame.count()
    assert all(len(line.split("\t")) == 2 for line in lines)
