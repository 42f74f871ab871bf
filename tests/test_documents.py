"""Sentence segmentation, story records, profiles and the actor registry."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from newsdesk.plans import documents, registry
from newsdesk.sources.xml_feeds import read_sentence_xml, write_story_xml


def _abbreviations(spark):
    return spark.createDataFrame([("mr.",), ("dr.",)], "abbreviation string")


# Texts are made up for the tests.
@pytest.mark.parametrize("text, limits, expected", [
    ('Mr. Smith went to Washington. He said "Stop. Now." Then he left (as J. R. Doe said. Really). The end is here.',
     (10, 512), ["Mr. Smith went to Washington.", 'He said "Stop. Now." Then he left (as J. R. Doe said. Really).',
                 "The end is here."]),
    ("It rained. The river rose over its banks. Nobody came. The town was empty by noon.", (20, 512),
     ["The river rose over its banks.", "The town was empty by noon."]),
    ("One opens (a bracket here. The second one is fine. The third one is fine. The fourth is too.", (5, 50),
     ["One opens (a bracket here.", "The second one is fine.", "The third one is fine.", "The fourth is too."]),
    ("A quote \"opens here. It never ends.", (5, 512), ['A quote "opens here.', "It never ends."]),
    (f"{'A' * 29}. {'B' * 30}. {'C' * 38}. {'D' * 39}.", (30, 40), [f"{'B' * 30}.", f"{'C' * 38}."]),
    ("", (5, 50), []), (None, (5, 50), []),
])
def test_segmentation(spark, text, limits, expected):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = documents.segment_sentences(docs, _abbreviations(spark), *limits).orderBy("sent_pos").collect()
    assert [r.sentence for r in got] == expected


def test_story_records_pair_parses_by_position(spark):
    records = spark.createDataFrame(
        [(1, "First one is long enough. Second one is also long.", "wire", ["(S first)", "(S second)"])],
        "doc_id long, text string, source string, parsed_sents array<string>")
    rows = documents.ingest_story_records(records, _abbreviations(spark), 10, 100).orderBy("sent_pos").collect()
    assert [(r.sent_pos, r.parse) for r in rows] == [(1, "(S first)"), (2, "(S second)")]


def test_segments_cover_documents(spark, small_dir):
    rows = documents.segment_sentences_job(spark, small_dir)
    assert rows.where((F.length("sentence") <= 100) | (F.length("sentence") >= 512)).count() == 0
    assert rows.select("doc_id", "sent_pos").distinct().count() == rows.count()


def test_registry_keeps_first_score(spark):
    existing = spark.createDataFrame([("ALMA", "b1", 40.0)], registry.REGISTRY)
    scored = spark.createDataFrame([("ALMA", "b2", 90.0), ("BRUNO", "b2", 0.0)], registry.REGISTRY)
    got = {r.name: (r.first_batch, r.score) for r in registry.register_new_actors(existing, scored).collect()}
    assert got == {"ALMA": ("b1", 40.0), "BRUNO": ("b2", 0.0)}
    assert [r.name for r in registry.visible(registry.register_new_actors(existing, scored)).collect()] == ["ALMA"]


def test_best_profile_prefers_most_hits_then_smaller_id(spark):
    # Documents are made up for the test.
    docs = spark.createDataFrame([(1, "alma said alma"), (2, "Alma alma alma"), (3, "bruno"), (4, "bruno")],
                                 "doc_id long, text string")
    got = {r.name: r.doc_id for r in registry.best_profiles(docs).collect()}
    assert got["ALMA"] == 2 and got["BRUNO"] == 3


def test_profiles_are_counted_only_for_the_names_asked_for(spark):
    # Documents and names are made up for the test.
    docs = spark.createDataFrame([(1, "alma said alma"), (2, "Alma bruno"), (3, "bruno bruno"), (4, None)],
                                 "doc_id long, text string")
    names = spark.createDataFrame([("ALMA",), ("CARLA",), (None,), ("ALMA",)], "name string")
    assert [tuple(r) for r in registry.best_profiles(docs, names).collect()] == [("ALMA", 1, 2)]
    got = sorted(map(tuple, registry.attach_profiles(names, docs).collect()), key=str)
    assert got == [("ALMA", 1, 2, "alma said alma"), ("ALMA", 1, 2, "alma said alma"),
                   ("CARLA", None, None, None), (None, None, None, None)]


def test_stories_survive_xml_files(spark, scratch):
    # Invented text with markup, characters that XML can't hold, and words that readers take for null.
    story = 'Ann said "a < b & c > d" \x01\x0b to them.\n\tÜber 中文 😀 ]]> <Sentence id="7"> went on.  null'
    rows = [(1, "null", story), (2, None, "Bob left. Carl & Co.\r\nstayed here."), (3, 'a "b" <c>', ""), (4, "s", None)]
    frame = spark.createDataFrame(rows, "id long, source string, text string").selectExpr("id", "'20240101' AS date", "source", "text")
    abbreviations = spark.createDataFrame([("co.",)], "abbreviation string")
    results = []
    for files in (1, 4):
        folder = f"{scratch}/stories-{files}"
        write_story_xml(frame.repartition(files), folder)
        found = documents.ingest_story_xml(read_sentence_xml(spark, folder), abbreviations, min_len=1)
        results.append(sorted(map(tuple, found.collect())))
    assert results[0] == results[1] == [
        ("1", 1, "20240101", "null", 'Ann said "a < b & c > d" to them.'),
        ("1", 2, "20240101", "null", 'Über 中文 😀 ]]> <Sentence id="7"> went on. null'),
        ("2", 1, "20240101", None, "Bob left."), ("2", 2, "20240101", None, "Carl & Co. stayed here.")]
