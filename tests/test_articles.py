"""Article jobs: SQL comparisons, brute-force checks and hand-made edge cases."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from newsdesk.functions.dates import day_number, story_date
from newsdesk.functions.parse_trees import constituents
from newsdesk.operators.phrases import leftmost_longest, match_all
from newsdesk.plans import articles

JOBS_WITH_SQL = [
    "normalize_article_dates", "ingest_articles", "lead_sentences", "discard_stories", "discard_sentences",
    "entity_tokens", "parse_tokens", "normalized_parses", "restore_case", "case_error_rate",
    "article_sentiment", "assemble_articles", "actor_lexicon", "agent_lexicon", "actor_codes_at_date",
]


def test_date_forms(spark):
    cases = [
        ("Tue, 02 Jan 2024 01:30:00 +0800", dt.date(2024, 1, 2)),
        ("  5 Feb 2023", dt.date(2023, 2, 5)),
        ("2023-12-08T09:22:39Z", dt.date(2023, 12, 8)),
        ("20100229", None),
        ("20240229", dt.date(2024, 2, 29)),
        ("300101", dt.date(2030, 1, 1)),
        ("310101", dt.date(1931, 1, 1)),
        ("31/02/2024", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "date_line string")
    got = [r.d for r in df.select(story_date("date_line").alias("d")).collect()]
    assert got == [want for _, want in cases]
    first = spark.createDataFrame([(dt.date(1601, 1, 1),)], "d date").select(day_number("d")).first()[0]
    assert first == 1


def test_only_words_that_open_a_phrase_give_ngrams(spark):
    texts = spark.createDataFrame([(1, ["A", "B", "A"]), (2, []), (3, None), (4, ["B", "C", "A", "B", "C"])], "id int, tokens array<string>")
    lexicon = spark.createDataFrame([("A B", "x"), ("A B C", "y"), ("A", "z"), ("C D", "w"), (None, "n"), ("A B", "v")],
                                    "phrase string, tag string")
    hits = match_all(texts, ["id"], "tokens", lexicon, lexicon_cols=["tag"])
    assert sorted((r.id, r.start, r.n_tokens, r.phrase, r.tag) for r in hits.collect()) == [
        (1, 1, 1, "A", "z"), (1, 1, 2, "A B", "v"), (1, 1, 2, "A B", "x"), (1, 3, 1, "A", "z"),
        (4, 3, 1, "A", "z"), (4, 3, 2, "A B", "v"), (4, 3, 2, "A B", "x"), (4, 3, 3, "A B C", "y")]
    # Only the words of each text are exploded, not all its n-grams.
    assert "sequence(" not in hits._jdf.queryExecution().optimizedPlan().toString()


def test_leftmost_longest_skips_overlaps(spark):
    texts = spark.createDataFrame([("s1", ["A", "B", "C", "D"])], "id string, tokens array<string>")
    lexicon = spark.createDataFrame([("A B",), ("B C",), ("C D",)], "phrase string")
    hits = match_all(texts, ["id"], "tokens", lexicon)
    assert hits.count() == 3
    kept = leftmost_longest(hits, ["id"]).orderBy("start").collect()
    assert [(r.start, r.phrase) for r in kept] == [(1, "A B"), (3, "C D")]


def _brute_force_matches(tokens, phrases):
    out, i = [], 0
    while i < len(tokens):
        here = [(len(p.split()), k, p) for p, k in phrases if tokens[i:i + len(p.split())] == p.split()]
        if here:
            n, k, p = sorted(here, key=lambda h: (-h[0], h[1], h[2]))[0]
            out.append((i + 1, n, p, k))
            i += n
        else:
            i += 1
    return out


def test_actor_phrase_matches_brute_force(spark, small_dir):
    got = articles.actor_phrase_matches_job(spark, small_dir)
    lexicon = [(r.phrase, "actor") for r in articles.actor_lexicon_job(spark, small_dir).select("phrase").distinct().collect()]
    lexicon += [(r.phrase, "agent") for r in articles.agent_lexicon_job(spark, small_dir).collect()]
    lead = articles.lead_sentences_job(spark, small_dir).collect()
    want = []
    for r in lead:
        tokens = [t.upper() for t in (r.sentence or "").split()]
        want += [(r.doc_id, r.sent_pos, *m) for m in _brute_force_matches(tokens, lexicon)]
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def _brute_force_tree(parse):
    nodes, stack, words, bad = [], [], 0, False
    for tok in re.findall(r"\([^()\s]*|\)|[^()\s]+", parse):
        if tok.startswith("("):
            label = tok[1:]
            nodes.append([len(nodes), stack[-1] if stack else None, len(stack),
                          "VB" if label == "MD" else label, words + 1, None])
            stack.append(len(nodes) - 1)
        elif tok == ")":
            if not stack:
                bad = True
                break
            nodes[stack.pop()][5] = words
        else:
            words += 1
    if bad or stack or not nodes:
        return []
    return [tuple(n) for n in nodes]


def test_constituents_brute_force(spark, odd_dir):
    rows = articles.sentences_of(spark, odd_dir, articles.LEAD).where(F.col("parse_sentence").isNotNull())
    got = rows.select("parse_sentence", constituents("parse_sentence").alias("nodes")).collect()
    for r in got:
        assert [tuple(n)[:6] for n in r.nodes] == _brute_force_tree(r.parse_sentence)


def test_unbalanced_parse_gives_no_nodes(spark):
    df = spark.createDataFrame([("(ROOT (S (NP (NNP A)) (VP (VBD b))",), ("(ROOT (NP (MD c))))",),
                                ("(ROOT (S (NP (NNP A)) (VP (MD will) (VP (VB go)))))",)], "p string")
    got = [r.n for r in df.select(constituents("p").alias("n")).collect()]
    assert got[0] == [] and got[1] == []
    labels = [n.label for n in got[2]]
    assert labels == ["ROOT", "S", "NP", "NNP", "VP", "VB", "VP", "VB"]
    assert [n.word for n in got[2]] == [None, None, None, "A", None, "will", None, "go"]
    assert got[2][0].first_token == 1 and got[2][0].last_token == 3


def test_node_with_two_words_gives_no_nodes(spark):
    # The parses are malformed on purpose for the test; the next one in the batch stays whole.
    df = spark.createDataFrame([("(NP (NN a b))",), ("(S b (NP (NN a)) c)",), ("(NP (NN \u00e9t\u00e9))",), (None,)], "p string")
    got = [r.n for r in df.coalesce(1).select(constituents("p").alias("n")).collect()]
    assert got[:2] == [[], []] and got[3] is None
    assert [(n.label, n.word) for n in got[2]] == [("NP", None), ("NN", "\u00e9t\u00e9")]


def test_actor_codes_follow_dates(spark):
    actors = spark.createDataFrame(
        [(1, "OREN TALL", [], [("NRLGOV", "20100101", "20200101"), ("NRLELI", None, None)]),
         (2, "NORLAND", ["NORLANDER"], [("NRL", None, None)]),
         (3, "NORLAND", [], [("XXX", None, None)])],
        "entry_no int, root string, aliases array<string>, roles array<struct<code:string,valid_from:string,valid_to:string>>")
    sents = spark.createDataFrame(
        [("d1", dt.date(2009, 12, 31), "Oren Tall met Norland ."),
         ("d2", dt.date(2010, 1, 1), "oren tall spoke"),
         ("d3", dt.date(2020, 1, 1), "Oren Tall left")],
        "doc_id string, story_date date, sentence string")
    got = {(r.doc_id, r.phrase): r.code for r in articles.actor_codes_at_date(sents, actors).collect()}
    assert got == {("d1", "OREN TALL"): "NRLELI", ("d1", "NORLAND"): "XXX",
                   ("d2", "OREN TALL"): "NRLGOV", ("d3", "OREN TALL"): "NRLELI"}


def test_sentiment_reads_no_parse_trees(spark, tiny_dir):
    plan = articles.article_sentiment_job(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "sentences:array<struct<sentence:string,sentime" in plan and "parse_sentence" not in plan
