"""Fair business ratings equal the exact solution of the penalised least squares."""

from __future__ import annotations

import random

import numpy as np
import pytest

from newsdesk.plans.fair_ratings import fair_business_ratings

SCHEMA = "review_id string, user_id string, business_id string, stars double"


def exact(rows, penalty=10.0):
    """Solve the normal equations of all offsets at once."""
    rows = list({r[0]: r for r in rows if r[3] is not None}.values())
    users, places = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    design = np.zeros((len(rows), len(users) + len(places)))
    for i, (_, user, place, _) in enumerate(rows):
        design[i, users.index(user)] = design[i, len(users) + places.index(place)] = 1
    stars = np.array([r[3] for r in rows])
    offsets = np.linalg.solve(design.T @ design + penalty * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    return dict(zip(places, stars.mean() + offsets[len(users):]))


def test_ratings_match_the_exact_solution(spark):
    # Invented reviews: one user and one business hold a third of them each, some are replayed or without stars.
    rng = random.Random(5)
    rows = [(f"r{i}", "busy" if rng.random() < 0.3 else f"u{rng.randrange(60)}",
             "popular" if rng.random() < 0.3 else f"b{rng.randrange(25)}",
             None if rng.random() < 0.05 else float(rng.randint(1, 5))) for i in range(1500)]
    rows += rows[:200]
    got = {r.business_id: r for r in fair_business_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = exact(rows)
    assert got.keys() == want.keys()
    assert all(got[b].fair_stars == pytest.approx(stars, abs=1e-3) for b, stars in want.items())
    counted = {r[0]: r for r in rows if r[2] == "popular" and r[3] is not None}.values()
    assert got["popular"].n_rated == len(counted)
    assert got["popular"].avg_stars == pytest.approx(sum(r[3] for r in counted) / len(counted))


def test_no_reviews_give_no_rows(spark):
    assert fair_business_ratings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert fair_business_ratings(spark.createDataFrame([("r", "u", "b", None)], SCHEMA)).count() == 0
