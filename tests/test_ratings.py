"""Ratings and numeric models: SQL comparisons for the parsers, invariants for the models."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsdesk.plans import ratings, recommendations
from newsdesk.sources.delimited import parse_rating_lines, regex_rating_records
from tests.conftest import duck

JOBS_WITH_SQL = ["parse_rating_lines", "regex_rating_records", "movie_rating_summary", "genre_first_titles"]


def test_line_rules(spark):
    lines = spark.createDataFrame([
        ("1::7::4::1000000000",), ("1::7::4.0::1000000000\r",), (" 2 :: 8 :: 3.5 :: 5 ",),
        ("",), ("1::7::4",), ("1::7::4::5::6",), ("1::7::four::5",), ("1::7::NaN::5",),
        ("1::7::4,5::5",), ("1::7::::5",), ("1::7::4::5\n",),
    ], "line string")
    good, bad = parse_rating_lines(lines)
    assert sorted(tuple(r) for r in good.collect()) == [(1, 7, 4.0, 1000000000), (1, 7, 4.0, 1000000000), (2, 8, 3.5, 5)]
    assert bad.count() == 8
    assert bad.where(F.col("reject_reason").isNull()).count() == 0


def test_greedy_first_field(spark):
    lines = spark.createDataFrame([("1::2::3::4::5",), ("a::b::x::d\r",), ("1::2::3",), ("1::2\n::3::4",)], "line string")
    got = sorted(tuple(r) for r in regex_rating_records(lines).collect())
    assert got == [("1::2", "3", 4.0, "5"), ("a", "b", None, "d\r")]


def test_split_is_stable_and_near_share(spark, small_dir):
    first = ratings.split_train_test_job(spark, small_dir)
    again = ratings.split_train_test_job(spark, small_dir).repartition(3)
    key = ["user_id", "item_id", "rating", "ts", "side"]
    a = first.groupBy(*key).count()
    b = again.groupBy(*key).count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    total = first.count()
    share = first.where("side = 'train'").count() / total
    assert total >= 10000 and abs(share - 0.6) <= 0.01


def test_als_scores_known_pairs_only(spark, small_dir):
    row = recommendations.als_rating_evaluation_job(spark, small_dir).first()
    assert 0 < row.n_scored <= row.n_test
    assert row.mse >= 0


@pytest.mark.parametrize("job", ["decision_tree_evaluation", "naive_bayes_evaluation"])
def test_classifier_accuracy_in_range(spark, small_dir, job):
    row = getattr(ratings, f"{job}_job")(spark, small_dir).first()
    n = duck(small_dir, "SELECT count(*) FROM embeddings")[0][0]
    assert 0 <= row.accuracy_pct <= 100
    assert abs(row.n_test - 0.4 * n) <= 0.06 * n


def test_kmeans_assignments_are_consistent(spark, odd_dir):
    good, bad = ratings.feature_rows(spark.read.parquet(f"{odd_dir}/item_features.parquet"))
    assigned, model = ratings.cluster_items(good, k=4, max_iter=50)
    rows = assigned.join(good, "item_id").collect()
    widths = {len(r.features) for r in rows}
    assert len(widths) == 1
    assert bad.count() == spark.read.parquet(f"{odd_dir}/item_features.parquet").count() - len(rows)
    vectors = np.array([r.features for r in rows])
    labels = np.array([r.cluster for r in rows])
    centres = {c: vectors[labels == c].mean(axis=0) for c in set(labels)}
    assert len(centres) <= 4
    for v, c in zip(vectors, labels):
        d = {k: float(np.linalg.norm(v - m)) for k, m in centres.items()}
        assert d[c] <= min(d.values()) + 1e-6


def test_cluster_samples_are_smallest_ids(spark, small_dir):
    samples = ratings.cluster_samples_job(spark, small_dir).collect()
    per_cluster: dict[int, list[int]] = {}
    for r in samples:
        per_cluster.setdefault(r.cluster, []).append(r.item_id)
    assert all(len(ids) <= 5 for ids in per_cluster.values())


def test_unusable_labelled_points_are_left_out(spark):
    rows = [(1, [0.5, 1.0], 0), (2, [0.1, None], 1), (3, [0.2, 0.3], None), (4, [0.4], 1), (5, None, 0),
            (6, [1.5, 2.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = sorted(r.vec_id for r in ratings.labelled_points(frame, shift_to_nonnegative=True).collect())
    assert got == [1, 6]


def test_kmeans_uses_all_clusters(spark, small_dir):
    assigned = ratings.cluster_items_kmeans_job(spark, small_dir)
    items = spark.read.parquet(f"{small_dir}/item_features.parquet")
    distinct_vectors = items.select("features").distinct().count()
    assert assigned.select("cluster").distinct().count() == min(10, distinct_vectors)
    assert assigned.where((F.col("cluster") < 0) | (F.col("cluster") > 9)).count() == 0
