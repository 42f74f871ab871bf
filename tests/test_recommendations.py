"""Recommendations and their evaluation on invented ratings with a clear pattern."""

from __future__ import annotations

import random

import pytest

from newsdesk.operators.numbering import number_ids
from newsdesk.plans import recommendations

BIG = 10_000_000_000
RATING = "user_id long, item_id long, rating double, ts long"


@pytest.fixture(scope="module")
def tastes(spark):
    """Two groups of users; each loves the movies that the other hates. Ids need more than 32 bits."""
    rng = random.Random(8)
    rows = [(BIG + u, BIG + m, 5.0 if u % 2 == m % 2 else 1.0, 0) for u in range(60) for m in range(60) if rng.random() < 0.5]
    return spark.createDataFrame(rows, RATING).repartition(4)


def test_users_get_their_own_groups_movies_first(spark, tastes, monkeypatch):
    movies = spark.createDataFrame([(BIG + m, f"Film {m} (2001)") for m in range(-5, 58)], "item_id long, title string")
    rated = {(r.user_id, r.item_id) for r in tastes.collect()}
    results = []
    for at_once in (200_000, 17):
        monkeypatch.setattr(recommendations, "MOVIES_AT_ONCE", at_once)
        results.append(sorted(map(tuple, recommendations.recommend_movies(tastes, movies, k=10).collect())))
    assert [r[:4] for r in results[0]] == [r[:4] for r in results[1]]
    for user in {u for u, _ in rated}:
        mine = [r for r in results[0] if r[0] == user]
        open_movies = {m for m in range(BIG, BIG + 58)} - {m for u, m in rated if u == user}
        assert [r[1] for r in mine] == list(range(1, min(10, len(open_movies)) + 1))
        assert {r[2] for r in mine} <= open_movies and all(r[3] == f"Film {r[2] - BIG} (2001)" for r in mine)
        assert [(-r[4], r[2]) for r in mine] == sorted((-r[4], r[2]) for r in mine)
        liked = [m for m in open_movies if m % 2 == user % 2]
        assert all(r[2] % 2 == user % 2 for r in mine[:len(liked)])


def test_no_ratings_give_no_recommendations(spark):
    movies = spark.createDataFrame([(1, "Film")], "item_id long, title string")
    assert recommendations.recommend_movies(spark.createDataFrame([], RATING), movies).count() == 0


def test_clear_tastes_are_predicted_better_than_by_the_mean(tastes):
    row = recommendations.als_rating_evaluation(tastes).first()
    assert row.mse < 1.0 and 0 < row.n_scored <= row.n_test  # ratings of 1 and 5 lie 2 from their mean


def test_numbers_are_dense_and_lossless(spark):
    ids = spark.range(BIG, BIG + 1000).selectExpr("CASE WHEN id % 7 > 0 THEN id END AS id").repartition(9)
    got = {r.id: r.n for r in number_ids(ids.unionAll(ids), "id", "n").collect()}
    assert set(got) == {i for i in range(BIG, BIG + 1000) if i % 7} and sorted(got.values()) == list(range(len(got)))
