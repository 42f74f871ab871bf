"""Posts: SQL comparisons and hand-made payloads."""

from __future__ import annotations

import datetime as dt

import pytest

from newsdesk.plans import posts, read_sql
from tests.conftest import assert_same_rows, duck

JOBS_WITH_SQL = ["original_posts", "tracked_posts", "clean_post_text"]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job = getattr(posts, f"{name}_job")
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, read_sql(name)))


@pytest.fixture()
def payloads(spark):
    ts = dt.datetime(2024, 1, 1, 12, 0, 0)
    # Payloads below are made up for the test.
    rows = [
        (1, 7, "Tempe, AZ", ts, ts, '{"id": 1, "user": {"id": 7}, "text": "Vote in the #Election!\\n\\tNow"}'),
        (1, 7, "Tempe, AZ", ts, ts, '{"id": 1, "user": {"id": 7}, "text": "Vote in the #Election!\\n\\tNow"}'),
        (2, 8, None, ts, ts, '{"id": 2, "user": {"id": 8}, "text": "x", "retweeted_status": null}'),
        (3, 9, "", ts, ts, '{"id": 3, "user": {"id": 9}, "text": "Caf\\u00e9 123 \\ud83c\\udf89 ok"}'),
        (4, 9, "", ts, ts, '{"id": 4, "user": {"id": 9}, "te'),
        (5, 10000000000, "", ts, ts, '{"id": 5, "user": {"id": 10000000000}}'),
    ]
    return spark.createDataFrame(rows, "post_id long, user_id long, location string, ts timestamp, "
                                       "received_at timestamp, payload string")


def test_originals_drop_reposts_replays_and_bad_json(payloads):
    good, bad = posts.original_posts(payloads)
    assert sorted(r.post_id for r in good.collect()) == [1, 3, 5]
    assert [r.post_id for r in bad.collect()] == [4]
    texts = {r.post_id: r.text for r in good.collect()}
    assert texts[3] == "Café 123 \U0001F389 ok" and texts[5] is None


def test_tracked_and_cleaned(payloads):
    good, _ = posts.original_posts(payloads)
    tracked = {r.post_id: r.matched for r in posts.tracked_posts(good).collect()}
    assert tracked == {1: True, 5: False}
    clean = {r.post_id: r.clean_text for r in posts.clean_post_text(good).collect()}
    assert clean == {1: "Vote in the #Election! Now", 3: "Caf 123 ok", 5: None}
    digits = {r.post_id: r.clean_text for r in posts.clean_post_text(good, strip_digits=True).collect()}
    assert digits[3] == "Caf ok"


def test_payloads_are_valid_to_their_end(spark):
    # Payloads are made up for the test; all but the first and the last two are broken on purpose.
    payloads = ['{"text": "a"}', '{"text": "a"} junk', "{'text': 'a'}", '{"text": "a"}, {"text": "b"}', '["a"]', "5", "",
                None, '{"text": "a"', '{"id": 5, "user": {"id": 1}}', ' {"text": null} ']
    frame = spark.createDataFrame(list(enumerate(payloads)), "post_id int, payload string")
    got = posts.check_payloads(frame).where("reject_reason IS NULL").collect()
    assert sorted(r.post_id for r in got) == [0, 9, 10]


def test_trending_hashtags(spark, odd_dir, small_dir):
    for tables in (odd_dir, small_dir):
        assert_same_rows(posts.trending_hashtags_job(spark, tables), duck(tables, read_sql("trending_hashtags")))


def test_hashtags_count_once_per_post_and_against_the_week_before(spark):
    # Posts are made up for the test.
    rows = [(1, 1, "#Ünrest #ünrest ##b!"), (2, 8, "#b"), (3, 9, "#b #b_2"), (4, 9, "#b"), (5, 9, "no tag #"), (6, 9, None)]
    frame = spark.createDataFrame(rows, "post_id long, n int, text string").selectExpr(
        "post_id", "timestamp_seconds(n * 86400 - 1) AS ts", "text")
    got = [(r.day.day, r["rank"], r.hashtag, r.n_posts, round(7 * r.usual)) for r in
           posts.trending_hashtags(frame).orderBy("day", "rank").collect()]
    assert got == [(1, 1, "b", 1, 0), (1, 2, "ünrest", 1, 0), (8, 1, "b", 1, 1), (9, 1, "b", 2, 1), (9, 2, "b_2", 1, 0)]
