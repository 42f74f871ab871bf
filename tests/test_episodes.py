"""Episodes of hostility: gaps, directions and counts."""

from __future__ import annotations

import datetime as dt

from newsdesk.plans.episodes import conflict_episodes


def test_episodes_split_at_long_gaps_whoever_acts(spark):
    # Events are made up for the test.
    first = dt.date(2020, 1, 1)

    def day(n: int) -> dt.date:
        return first + dt.timedelta(days=n)

    rows = [("s1", 0, "NRL", "SUD", "190"), ("s1", 0, "SUD", "NRL", "112"), ("s2", 30, "SUD", "NRL", "20"),
            ("s3", 61, "NRL", "SUD", "1011"), ("s4", 15, "NRL", "SUD", "040"), ("s5", 5, "NRL", "NRL", "173"),
            ("s6", 7, "NRL", None, "190"), ("s7", 30, "NRL", "SUD", "190")]
    events = spark.createDataFrame([(d, day(n), s, t, c) for d, n, s, t, c in rows],
                                   "doc_id string, story_date date, source string, target string, code string")
    got = sorted(tuple(r) for r in conflict_episodes(events).collect())
    assert got == [("NRL", "NRL", day(5), day(5), 1, 1), ("NRL", "SUD", day(0), day(30), 4, 3),
                   ("NRL", "SUD", day(61), day(61), 1, 1)]
    assert conflict_episodes(events.limit(0)).count() == 0
