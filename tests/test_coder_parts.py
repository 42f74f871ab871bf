"""Lexicon expansion, issue counts and phrase heads."""

from __future__ import annotations

import datetime as dt

from newsdesk.plans import events

VERB = ("entry_no int, verb_class string, class_code string, stem string, particle string, forms array<string>, "
        "active_code string, passive_code string")


def test_verb_lexicon_inherits_class_code_and_keeps_first_entry(spark):
    # Verb entries are made up for the test.
    verbs = spark.createDataFrame([
        (1, "SAY", "010", "SAY", None, ["SAY", "SAID", "SAID"], "010", None),
        (2, "LAUNCH", None, "LAUNCH", None, ["LAUNCHED"], None, None),
        (3, "HOST", "042", "HOST", None, ["HOSTED"], None, "043"),
        (4, "SAY", "099", "SAY", None, ["SAID"], "099", None),
        (5, "CALL", "020", "CALL", "ON", ["CALLED"], "020", None),
    ], VERB)
    got = {(r.form, r.particle): (r.entry_no, r.active_code, r.passive_code)
           for r in events.verb_lexicon(verbs).collect()}
    assert got[("SAID", None)] == (1, "010", "010")
    assert got[("LAUNCHED", None)] == (2, None, None)
    assert got[("HOSTED", None)] == (3, "042", "043")
    assert got[("CALLED", "ON")] == (5, "020", "020")
    assert len(got) == 5


def test_issue_variants_and_counts(spark):
    # Issue phrases and sentences are made up for the test.
    issues = spark.createDataFrame([("PEACE TALKS", "PEACE", False), ("TALKS", "DIALOGUE", False),
                                    ("OIL", "ENERGY", False), ("OLIVE OIL", None, True)],
                                   "phrase string, code string, exclude boolean")
    lex = {r.phrase for r in events.issue_lexicon(issues).collect()}
    assert {"PEACE TALKS", "PEACE TALKSES", "PEACE-TALKS", "OIL", "OILS", "OLIVE OIL"} <= lex
    sentences = spark.createDataFrame([
        ("d1", 1, ["THE", "PEACE", "TALKS", "ON", "OIL", "AND", "OILS"]),
        ("d2", 1, ["OLIVE", "OIL", "PRICES", "AND", "OIL"]),
        ("d3", 1, ["PEACE-TALKS", "RESUMED"]),
    ], "doc_id string, sent_pos int, tokens array<string>")
    got = {(r.doc_id, r.issue): r.n for r in events.count_issues(sentences, issues).collect()}
    # Shortest match first at each position, scanning left to right: TALKS lies inside PEACE TALKS.
    assert got == {("d1", "PEACE"): 1, ("d1", "ENERGY"): 2, ("d3", "PEACE"): 1}
    # Exclusions are told from the same hits as the counts.
    plan = events.count_issues(sentences, issues)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("posexplode") == 1


def _parsed(spark, parses):
    frame = spark.createDataFrame(
        [(f"d{i}", "b", dt.date(2020, 1, 1), 1, "1", "x", p, None, None) for i, p in enumerate(parses)],
        "doc_id string, batch string, story_date date, sent_pos int, sentence_id string, sentence string, "
        "parse_sentence string, ner string, sentiment int")
    return events.parsed_sentences(frame)


def test_phrase_heads(spark):
    # The parse is written by hand for the test.
    parsed = _parsed(spark, ["(ROOT (S (NP (NP (DT the) (NNS rebels)) (PP (IN from) (NP (NNP Sudia)))) "
                             "(VP (MD will) (VP (VB attack) (NP (PRP it)))) (. .)))"])
    heads = {(r.node_id, r.label): r.head for r in events.phrase_heads(parsed).collect()}
    assert heads[(2, "NP")] == "rebels"
    assert heads[(3, "NP")] == "rebels"
    assert heads[(8, "NP")] == "Sudia"
    assert heads[(1, "S")] == "attack"
    assert heads[(14, "NP")] == "it"
    assert heads[(10, "VP")] == "attack"


def test_each_tree_is_read_and_solved_once(spark):
    # The parse is written by hand for the test.
    parsed = _parsed(spark, ["(S (NP (NNP Sudia)) (VP (VBD left)))"])
    plan = events.phrase_heads(parsed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert plan.count("aggregate(") == 1


def test_verbs_and_patterns_are_coded_without_a_shuffle(spark):
    # Verb entries, patterns and the parse are made up for the test.
    verbs = spark.createDataFrame([
        (3, "CALL", "010", "CALL", None, ["CALLED"], "010", "011"),
        (1, "CALL OFF", "020", "CALL", "OFF", ["CALLED"], "020", None),
        (2, "CALL ON", "030", "CALL", "ON", ["CALLED"], "030", None),
        (4, "BREAK UP", "040", "BREAK", "UP", ["BROKE"], "040", None),
    ], VERB)
    patterns = spark.createDataFrame([(1, "CALL", "099", [("after", None, "TALKS", [])])],
                                     "pattern_id long, verb_class string, code string, "
                                     "slots array<struct<side:string,prep:string,head:string,modifiers:array<string>>>")
    synsets = spark.createDataFrame([("&X", ["Y"])], "name string, members array<string>")
    parsed = _parsed(spark, [f"(S (NP (NNP Sudia)) (VP {rest}))" for rest in (
        "(VBD called) (NP (NNP Norland))", "(VBD called) (PRT (RP off)) (NP (NNS talks))",
        "(VBD called) (PP (IN on) (NP (NNP Norland)))", "(VBD called) (NP (NNS talks))",
        "(VBD broke) (NP (NNS talks))", "(VBD left)")])
    clauses = events.clause_rows(parsed)
    coded = events.match_verb_patterns(events.code_verbs(clauses, verbs), patterns, synsets)
    got = {r.doc_id: (r.verb_class, r.code, r.pattern_id) for r in coded.collect()}
    assert got == {"d0": ("CALL", "010", None), "d1": ("CALL OFF", "020", None), "d2": ("CALL ON", "030", None),
                   "d3": ("CALL", "099", 1), "d4": ("BREAK UP", None, None), "d5": (None, None, None)}
    plan = coded._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "doc_id" in line]


def test_clauses_are_found_while_parses_are_read(spark):
    # The parses are written by hand for the test.
    parsed = _parsed(spark, [
        "(S (NP (NNP Norland)) (VP (MD will) (RB not) (VP (VB plan) (S (VP (TO to) (VP (VB aid) (NP (PRP itself))))))))",
        "(S (NP (NP (NNP Sudia)) (SBAR (WHNP (WDT which)) (S (VP (VBD attacked) (NP (NNS rebels)) (PP (IN in) (NP (NNP Pella))))))) "
        "(VP (VBD was) (VP (VBN blamed))))"])
    clauses = events.clause_rows(parsed)
    got = {r.verb: r for r in clauses.collect()}
    assert set(got) == {"PLAN", "AID", "ATTACKED", "BLAMED"}
    assert got["PLAN"].negated and not got["AID"].negated and got["BLAMED"].passive
    assert got["AID"].subject_np is None and got["AID"].own_subject == got["PLAN"].subject_np == 1
    assert got["AID"].parent_clause == got["PLAN"].clause_id
    assert got["ATTACKED"].subject_np == 2
    assert [(p.side, p.prep, p.head, p.words) for p in got["ATTACKED"].phrases] == [
        ("before", None, "SUDIA", ["SUDIA"]), ("after", None, "REBELS", ["REBELS"]), ("after", "IN", "PELLA", ["PELLA"])]
    plan = clauses._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "lambda" not in plan


def test_mentions_are_shuffled_once(spark):
    # Dictionary entries and the parse are made up for the test.
    role = "array<struct<code:string,valid_from:string,valid_to:string>>"
    actors = spark.createDataFrame([(1, "NORLAND", ["OLD NORLAND"], [("NRL", None, None)])],
                                   f"entry_no int, root string, aliases array<string>, roles {role}")
    agents = spark.createDataFrame([(1, "REBEL", None, "REB")], "entry_no int, phrase string, plural string, code string")
    parsed = _parsed(spark, ["(S (NP (JJ Old) (NNP Norland) (NN rebel)) (VP (VBD left)))"])
    mentions = events.tag_actor_mentions(parsed, actors, agents)
    assert sorted((r.start, r.phrase, r.code) for r in mentions.collect()) == [(1, "OLD NORLAND", "NRL"), (3, "REBEL", "REB")]
    plan = mentions._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert len([line for line in plan.splitlines() if "hashpartitioning(doc_id" in line]) == 1
