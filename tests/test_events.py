"""Event coding on hand-parsed sentences with a small made-up dictionary."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsdesk.plans import events

ACTOR = ("entry_no int, root string, aliases array<string>, "
         "roles array<struct<code:string,valid_from:string,valid_to:string>>")
AGENT = "entry_no int, phrase string, plural string, code string"
VERB = ("entry_no int, verb_class string, class_code string, stem string, particle string, forms array<string>, "
        "active_code string, passive_code string")


@pytest.fixture(scope="module")
def lexicons(spark):
    # Dictionary entries are invented for the test.
    actors = spark.createDataFrame([
        (1, "NORLAND", ["NORLAND"], [("NRL", None, None)]),
        (2, "SUDIA", ["SUDIA"], [("SUD", None, None)]),
        (5, "VESTIA", ["VESTIA"], [("VES", None, None)]),
        (3, "NORLAND TRADE COUNCIL", [], [("IGOTRD", None, None)]),
        (4, "OREN TALL", [], [("NRLGOV", "20100101", "20200101"), ("NRLELI", None, None)]),
    ], ACTOR)
    agents = spark.createDataFrame([
        (1, "MINISTER", None, "~GOV"), (2, "REBEL", None, "~REB"), (3, "COMMANDER", None, "~MIL"),
        (4, "CITIZEN", None, "~PPL"),
    ], AGENT)
    verbs = spark.createDataFrame([
        (1, "SAY", "010", "SAY", None, ["SAY", "SAYS", "SAID"], "010", None),
        (2, "PLAN", "030", "PLAN", None, ["PLAN", "PLANS", "PLANNED"], "030", None),
        (3, "CONSULT", "040", "CONSULT", None, ["CONSULT", "CONSULTED"], "040", None),
        (4, "SUPPLY", "060", "SUPPLY", None, ["SUPPLY", "SUPPLIED"], "060", None),
        (5, "AID", "070", "AID", None, ["AID", "AIDED"], "070", None),
        (6, "ARREST", "173", "ARREST", None, ["ARREST", "ARRESTED"], "173", None),
        (7, "ATTACK", "190", "ATTACK", None, ["ATTACK", "ATTACKED"], "190", None),
        (8, "LAUNCH", None, "LAUNCH", None, ["LAUNCH", "LAUNCHED"], None, None),
    ], VERB)
    discards = spark.createDataFrame([("CHESS FINAL", "sentence"), ("FILM FESTIVAL", "story")], "phrase string, scope string")
    patterns = spark.createDataFrame([
        (2, "LAUNCH", "190", [("after", None, "&RAID", []), ("after", "ON", "+", [])]),
        (1, "LAUNCH", "195", [("after", None, "&RAID", ["AIR"]), ("after", "ON", "+", [])]),
        (3, "ATTACK", "183", [("before", None, "BOMB", []), ("after", None, "+", [])]),
    ], "pattern_id long, verb_class string, code string, "
       "slots array<struct<side:string,prep:string,head:string,modifiers:array<string>>>")
    rules = spark.createDataFrame([
        (1, "not", None, "060", "121"), (2, "to", "030", "070", "033"), (3, "to", "030", "190", "138"),
        (4, "that", "010", "190", "112"), (5, "that", "010", "138", "112"), (5, "that", "010", "138", "112"),
    ], "rule_id long, relation string, outer_code string, inner_code string, code string")
    return {"actors": actors, "agents": agents, "verbs": verbs, "discards": discards, "patterns": patterns,
            "synsets": spark.createDataFrame([("&RAID", ["RAID", "STRIKE"])], "name string, members array<string>"),
            "code_rules": rules}


# Parses are written by hand for the test.
CASES = {
    "active": ("Norland attacked Sudia .",
               "(ROOT (S (NP (NNP Norland)) (VP (VBD attacked) (NP (NNP Sudia))) (. .)))",
               {("NRL", "SUD", "190")}),
    "passive": ("Sudia was attacked by Norland .",
                "(ROOT (S (NP (NNP Sudia)) (VP (VBD was) (VP (VBN attacked) (PP (IN by) (NP (NNP Norland))))) (. .)))",
                {("NRL", "SUD", "190")}),
    "role alone": ("Rebels attacked Sudia .",
                   "(ROOT (S (NP (NNS Rebels)) (VP (VBD attacked) (NP (NNP Sudia))) (. .)))",
                   {("---REB", "SUD", "190")}),
    "pattern": ("Norland launched a raid on Sudia .",
                "(ROOT (S (NP (NNP Norland)) (VP (VBD launched) (NP (DT a) (NN raid)) "
                "(PP (IN on) (NP (NNP Sudia)))) (. .)))",
                {("NRL", "SUD", "190")}),
    "verb chain": ("Norland plans to aid Sudia .",
                   "(ROOT (S (NP (NNP Norland)) (VP (VBZ plans) (S (VP (TO to) (VP (VB aid) (NP (NNP Sudia)))))) (. .)))",
                   {("NRL", "SUD", "033")}),
    "negation": ("Norland will not supply Sudia .",
                 "(ROOT (S (NP (NNP Norland)) (VP (MD will) (RB not) (VP (VB supply) (NP (NNP Sudia)))) (. .)))",
                 {("NRL", "SUD", "121")}),
    "reported": ("Norland said Sudia attacked rebels .",
                 "(ROOT (S (NP (NNP Norland)) (VP (VBD said) (SBAR (S (NP (NNP Sudia)) "
                 "(VP (VBD attacked) (NP (NNS rebels)))))) (. .)))",
                 {("NRL", "SUD", "112")}),
    "cooperation": ("Norland and Sudia consulted .",
                    "(ROOT (S (NP (NP (NNP Norland)) (CC and) (NP (NNP Sudia))) (VP (VBD consulted)) (. .)))",
                    {("NRL", "SUD", "040"), ("SUD", "NRL", "040")}),
    "actor with role and date": ("Norland minister Oren Tall arrested Sudia rebels .",
                                 "(ROOT (S (NP (NNP Norland) (NN minister) (NNP Oren) (NNP Tall)) "
                                 "(VP (VBD arrested) (NP (NNP Sudia) (NNS rebels))) (. .)))",
                                 {("NRLGOV", "SUDREB", "173")}),
    "actor from a prepositional phrase": ("The rebels from Sudia attacked Norland .",
                                          "(ROOT (S (NP (NP (DT The) (NNS rebels)) (PP (IN from) (NP (NNP Sudia)))) "
                                          "(VP (VBD attacked) (NP (NNP Norland))) (. .)))",
                                          {("SUDREB", "NRL", "190")}),
    "longest match": ("The Norland Trade Council aided Sudia .",
                      "(ROOT (S (NP (DT The) (NNP Norland) (NNP Trade) (NNP Council)) (VP (VBD aided) "
                      "(NP (NNP Sudia))) (. .)))",
                      {("IGOTRD", "SUD", "070")}),
    "negated plan": ("Norland did not plan to aid Sudia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD did) (RB not) (VP (VB plan) (S (VP (TO to) (VP (VB aid) "
        "(NP (NNP Sudia))))))) (. .)))",
        set()),
    "negated report": ("Norland did not say Sudia attacked Vestia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD did) (RB not) (VP (VB say) (SBAR (S (NP (NNP Sudia)) "
        "(VP (VBD attacked) (NP (NNP Vestia))))))) (. .)))",
        set()),
    "reported plan": ("Norland said Sudia planned to attack Vestia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD said) (SBAR (S (NP (NNP Sudia)) (VP (VBD planned) (S (VP (TO to) "
        "(VP (VB attack) (NP (NNP Vestia))))))))) (. .)))",
        {("NRL", "SUD", "112")}),
    "pattern with its own preposition": ("Norland launched a raid from Vestia on Sudia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD launched) (NP (DT a) (NN raid)) (PP (IN from) (NP (NNP Vestia))) "
        "(PP (IN on) (NP (NNP Sudia)))) (. .)))",
        {("NRL", "SUD", "190")}),
    "pattern with a modifier inside the object": ("Norland launched an air strike on Sudia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD launched) (NP (NP (DT an) (NN air) (NN strike)) "
        "(PP (IN on) (NP (NNP Sudia))))) (. .)))",
        {("NRL", "SUD", "195")}),
    "pattern before the verb": ("The Norland bomb attacked Sudia .",
        "(ROOT (S (NP (DT The) (NNP Norland) (NN bomb)) (VP (VBD attacked) (NP (NNP Sudia))) (. .)))",
        {("NRL", "SUD", "183")}),
    "two targets in a flat phrase": ("Norland attacked Sudia and Vestia .",
        "(ROOT (S (NP (NNP Norland)) (VP (VBD attacked) (NP (NNP Sudia) (CC and) (NNP Vestia))) (. .)))",
        {("NRL", "SUD", "190"), ("NRL", "VES", "190")}),
    "cooperation in a flat phrase": ("Norland and Sudia consulted .",
        "(ROOT (S (NP (NNP Norland) (CC and) (NNP Sudia)) (VP (VBD consulted)) (. .)))",
        {("NRL", "SUD", "040"), ("SUD", "NRL", "040")}),
    "actor in a nested phrase": ("Norland 's minister attacked Sudia .",
        "(ROOT (S (NP (NP (NNP Norland) (POS 's)) (NN minister)) (VP (VBD attacked) (NP (NNP Sudia))) (. .)))",
        {("NRLGOV", "SUD", "190")}),
    "role in a nested phrase": ("Norland , the rebels , attacked Sudia .",
        "(ROOT (S (NP (NP (NNP Norland)) (, ,) (NP (DT the) (NNS rebels)) (, ,)) (VP (VBD attacked) "
        "(NP (NNP Sudia))) (. .)))",
        {("NRLREB", "SUD", "190")}),
    "role of two actors": ("The ministers of Norland and Sudia aided Vestia .",
        "(ROOT (S (NP (NP (DT The) (NNS ministers)) (PP (IN of) (NP (NP (NNP Norland)) (CC and) (NP (NNP Sudia))))) "
        "(VP (VBD aided) (NP (NNP Vestia))) (. .)))",
        {("NRLGOV", "VES", "070"), ("SUDGOV", "VES", "070")}),
    "role that has its actor": ("Norland 's talks with Sudia rebels aided Vestia .",
        "(ROOT (S (NP (NP (NP (NNP Norland) (POS 's)) (NNS talks)) (PP (IN with) (NP (NNP Sudia) (NNS rebels)))) "
        "(VP (VBD aided) (NP (NNP Vestia))) (. .)))",
        {("NRL", "VES", "070")}),
    "actor in a verb phrase": ("Rebels fighting Sudia attacked Vestia .",
        "(ROOT (S (NP (NP (NNS Rebels)) (VP (VBG fighting) (NP (NNP Sudia)))) (VP (VBD attacked) "
        "(NP (NNP Vestia))) (. .)))",
        {("SUDREB", "VES", "190")}),
    "relative clause": ("Norland , which attacked Sudia , aided Vestia .",
        "(ROOT (S (NP (NP (NNP Norland)) (, ,) (SBAR (WHNP (WDT which)) (S (VP (VBD attacked) (NP (NNP Sudia))))) "
        "(, ,)) (VP (VBD aided) (NP (NNP Vestia))) (. .)))",
        {("NRL", "SUD", "190"), ("NRL", "VES", "070")}),
    "longest match within one phrase": ("Norland Trade Council aided Sudia .",
        "(ROOT (S (NP (NP (NNP Norland)) (NP (NNP Trade) (NNP Council))) (VP (VBD aided) (NP (NNP Sudia))) (. .)))",
        {("NRL", "SUD", "070")}),
    "discarded": ("Norland attacked Sudia at the chess final .",
                  "(ROOT (S (NP (NNP Norland)) (VP (VBD attacked) (NP (NNP Sudia)) (PP (IN at) (NP (DT the) "
                  "(NN chess) (NN final)))) (. .)))",
                  set()),
}


def _sentences(spark, rows):
    return spark.createDataFrame(
        [(f"d{i}", "b1", dt.date(2015, 6, 1), 1, "1", text, parse, None, None)
         for i, (text, parse) in enumerate(rows)],
        "doc_id string, batch string, story_date date, sent_pos int, sentence_id string, sentence string, "
        "parse_sentence string, ner string, sentiment int")


@pytest.fixture(scope="module")
def coded_cases(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    names = sorted(CASES)
    frame = _sentences(spark, [CASES[n][:2] for n in names])
    got: dict[str, set] = {n: set() for n in names}
    for r in events.sentence_events(frame, lexicons).collect():
        got[names[int(r.doc_id[1:])]].add((r.source, r.target, r.code))
    return got


@pytest.mark.parametrize("case", sorted(CASES))
def test_case(coded_cases, case):
    assert coded_cases[case] == CASES[case][2]


def test_pronouns_take_clause_subjects(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    rows = [
        ("Norland said Sudia attacked it .",
         "(ROOT (S (NP (NNP Norland)) (VP (VBD said) (SBAR (S (NP (NNP Sudia)) (VP (VBD attacked) "
         "(NP (PRP it)))))) (. .)))"),
        ("Norland said Sudia attacked itself .",
         "(ROOT (S (NP (NNP Norland)) (VP (VBD said) (SBAR (S (NP (NNP Sudia)) (VP (VBD attacked) "
         "(NP (PRP itself)))))) (. .)))"),
    ]
    parsed = events.coding_sentences(_sentences(spark, rows), discards)
    mentions = events.tag_actor_mentions(parsed, actors, agents)
    roles = events.clause_roles(parsed, mentions, lexicons)
    got = {r.doc_id: r.targets for r in roles.where(F.col("verb") == "ATTACKED").collect()}
    assert got == {"d0": ["NRL"], "d1": ["SUD"]}


def test_each_clause_is_composed_once(spark, lexicons):
    # The sentence is made up for the test.
    frame = _sentences(spark, [("Norland attacked Sudia .", "(ROOT (S (NP (NNP Norland)) (VP (VBD attacked) (NP (NNP Sudia))) (. .)))")])
    coded = events.sentence_events(frame, lexicons)
    assert coded._jdf.queryExecution().optimizedPlan().toString().count("aggregate(sequence(1") == 1


def test_dates_change_the_actor_code(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    text, parse = "Oren Tall attacked Sudia .", ("(ROOT (S (NP (NNP Oren) (NNP Tall)) (VP (VBD attacked) "
                                                 "(NP (NNP Sudia))) (. .)))")
    frame = _sentences(spark, [(text, parse)] * 3).withColumn(
        "story_date", F.element_at(F.array(F.lit(dt.date(2009, 12, 31)), F.lit(dt.date(2010, 1, 1)),
                                           F.lit(dt.date(2020, 1, 1))),
                                   F.substring("doc_id", 2, 1).cast("int") + 1))
    got = {r.doc_id: r.source for r in events.sentence_events(frame, lexicons).collect()}
    assert got == {"d0": "NRLELI", "d1": "NRLGOV", "d2": "NRLELI"}


def test_story_dedupe_and_summary(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    text, parse, _ = CASES["active"]
    frame = _sentences(spark, [(text, parse)]).unionByName(
        _sentences(spark, [(text, parse)]).withColumn("sent_pos", F.lit(2)))
    coded = events.sentence_events(frame, lexicons)
    deduped = events.dedupe_story_events(coded).collect()
    assert len(deduped) == 1 and deduped[0].sent_ids == [1, 2]


def test_story_outputs(spark, lexicons, tmp_path):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    names = ["active", "cooperation", "discarded"]
    rows = [("wire_eng_1", "b1", dt.date(2015, 6, 1), i + 1, str(i + 1), CASES[n][0], CASES[n][1], None, None)
            for i, n in enumerate(names)]
    frame = spark.createDataFrame(rows, _sentences(spark, []).schema)
    coded = events.sentence_events(frame, lexicons)
    by_story = events.events_by_story(coded).collect()
    assert len(by_story) == 1
    assert [(e.sent_pos, e.source, e.target, e.code) for e in by_story[0].events] == [
        (1, "NRL", "SUD", "190"), (2, "NRL", "SUD", "040"), (2, "SUD", "NRL", "040")]
    parsed = events.coding_sentences(frame, discards)
    summary = events.coding_summary(frame, discards, coded, parsed).first()
    assert (summary.n_stories, summary.n_sentences, summary.n_story_discards, summary.n_sentence_discards,
            summary.n_coded_sentences, summary.n_events, summary.n_sentences_without_events) == (1, 3, 0, 1, 2, 3, 0)
    deduped = events.dedupe_story_events(coded)
    lines = {tuple(r) for r in events.event_lines(deduped).collect()}
    assert ("20150601", "NRL", "SUD", "190", "", "wire_eng_1-1", "", "wire") in lines
    out = str(tmp_path / "tsv")
    events.write_events_tsv(deduped, out)
    written = [r.value.split("\t") for r in spark.read.text(out).collect()]
    assert len(written) == 3 and all(len(w) == 8 for w in written)


def test_evidence_text(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    text, parse, _ = CASES["actor with role and date"]
    frame = _sentences(spark, [(text, parse)])
    parsed = events.coding_sentences(frame, discards)
    mentions = events.tag_actor_mentions(parsed, actors, agents)
    coded = events.sentence_events(frame, lexicons)
    got = events.attach_event_evidence(coded, parsed, mentions, actors).first()
    assert got.source_text == "NORLAND MINISTER OREN TALL" and got.target_text == "SUDIA REBELS"
    assert got.verb_text == "ARRESTED" and got.source_root == "NORLAND" and got.target_root == "SUDIA"


def test_monthly_counts(spark):
    rows = [("d1", dt.date(2015, 6, 1), "NRL", "SUD", "190"), ("d1", dt.date(2015, 6, 1), "NRL", "SUD", "193"),
            ("d2", dt.date(2015, 6, 20), "NRL", "SUD", "195"), ("d3", dt.date(2015, 7, 2), "NRL", "SUD", "190")]
    story = spark.createDataFrame(rows, "doc_id string, story_date date, source string, target string, code string")
    got = {(r.month, r.root_code): (r.n_events, r.n_stories) for r in events.event_counts_by_month(story).collect()}
    assert got == {(dt.date(2015, 6, 1), "19"): (3, 2), (dt.date(2015, 7, 1), "19"): (1, 1)}


def test_evidence_for_inherited_and_reported_roles(spark, lexicons):
    actors, agents, discards = lexicons["actors"], lexicons["agents"], lexicons["discards"]
    names = ["verb chain", "reported", "passive"]
    frame = _sentences(spark, [CASES[n][:2] for n in names])
    parsed = events.coding_sentences(frame, discards)
    mentions = events.tag_actor_mentions(parsed, actors, agents)
    coded = events.sentence_events(frame, lexicons)
    got = {r.doc_id: (r.source_text, r.target_text)
           for r in events.attach_event_evidence(coded, parsed, mentions, actors).collect()}
    assert got == {"d0": ("NORLAND", "SUDIA"), "d1": ("NORLAND", "SUDIA"), "d2": ("NORLAND", "SUDIA")}


def test_equal_events_of_a_day_are_merged(spark):
    rows = [("ap_1", dt.date(2015, 6, 1), "NRL", "SUD", "190"), ("ap_1", dt.date(2015, 6, 1), "NRL", "SUD", "190"),
            ("ap_2", dt.date(2015, 6, 1), "NRL", "SUD", "190"), ("AP", dt.date(2015, 6, 1), "NRL", "SUD", "190"),
            ("ap_1", dt.date(2015, 6, 1), "SUD", "NRL", "190"), ("ap_3", dt.date(2015, 6, 2), "NRL", "SUD", "190")]
    frame = spark.createDataFrame(rows, "doc_id string, story_date date, source string, target string, code string")
    got = {(r.story_date.day, r.source): tuple(r)[4:] for r in events.daily_events(frame).collect()}
    assert got == {(1, "NRL"): (3, 2, "AP"), (1, "SUD"): (1, 1, "ap_1"), (2, "NRL"): (1, 1, "ap_3")}
