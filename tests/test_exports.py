"""Round trips: RSS feeds, sentence XML, article JSON lines; and the coded-event stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from newsdesk.plans import events, exports
from newsdesk.sources.tables import read_table
from newsdesk.streaming import events as event_streams


def test_rss_round_trip_is_exact(spark, odd_dir):
    built = exports.feed_items_from_pages(read_table(spark, odd_dir, "pages"))
    back = exports.rss_feed_round_trip_job(spark, odd_dir)
    assert built.exceptAll(back).count() == 0 and back.exceptAll(built).count() == 0


def test_rss_reads_both_date_spellings(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "feed.xml")
    # A made-up feed with one item per spelling and a missing field.
    with open(path, "w", encoding="utf-8") as f:
        f.write('<rss version="2.0"><channel><title>a.example</title>'
                '<item><guid>1</guid><title>A &amp; B</title><pubDate>Mon, 01 Jan 2024</pubDate></item>'
                '<item><guid>2</guid><pubdate>Tue, 02 Jan 2024</pubdate></item></channel></rss>')
    from newsdesk.sources.xml_feeds import read_feeds
    got = {r.guid: (r.title, r.pub_date) for r in read_feeds(spark, folder).collect()}
    assert got == {"1": ("A & B", "Mon, 01 Jan 2024"), "2": (None, "Tue, 02 Jan 2024")}


def test_sentence_xml_round_trip_is_exact(spark, odd_dir):
    built = exports.sentence_elements(spark, odd_dir)
    back = exports.sentences_xml_round_trip_job(spark, odd_dir)
    assert built.exceptAll(back).count() == 0 and back.exceptAll(built).count() == 0


def test_event_stream_equals_batch(spark, tiny_dir):
    batch = events.code_events_job(spark, tiny_dir).select("doc_id", "source", "target", "code", "sent_ids")
    stream = event_streams.stream_code_events_job(spark, tiny_dir).select(
        "doc_id", "source", "target", "code", "sent_ids")
    assert batch.exceptAll(stream).count() == 0 and stream.exceptAll(batch).count() == 0


def test_a_batch_of_the_event_stream_is_coded_once(spark, tiny_dir):
    run = event_streams._code_batch(read_table(spark, tiny_dir, "articles"), events.dictionaries(spark, tiny_dir))
    plan = run["events"]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and run["events"].count() > 0
