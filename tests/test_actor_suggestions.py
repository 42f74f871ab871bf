"""Draft dictionary entries and rediscovery on hand-parsed sentences with an invented dictionary."""

from __future__ import annotations

import datetime as dt

import pytest

from newsdesk.plans import actor_suggestions as suggestions

ACTOR = ("entry_no int, root string, aliases array<string>, "
         "roles array<struct<code:string,valid_from:string,valid_to:string>>")
SENTENCE = ("doc_id string, batch string, story_date date, sent_pos int, sentence_id string, sentence string, "
            "parse_sentence string, ner string, sentiment int")


@pytest.fixture(scope="module")
def actors(spark):
    return spark.createDataFrame([(1, "NORLAND", None, [("NRL", None, None)]), (2, "SUDIA", [], [("SUD", None, None)]),
                                  (3, "MARA HOLT", ["HOLT"], [("NRLGOV", None, None)]), (4, "UNCODED", [], [])], ACTOR)


@pytest.fixture(scope="module")
def sentences(spark):
    rows = [
        ("d1", 1, "Norland minister Pell met Sudia rebels .", "(PERSON,Pell)",
         "(ROOT (S (NP (NNP Norland) (NN minister) (NNP Pell)) (VP (VBD met) (NP (NNP Sudia) (NNS rebels))) (. .)))"),
        ("d1", 2, "Norland 's Pell left .", None, "(ROOT (S (NP (NP (NNP Norland) (POS 's)) (NNP Pell)) (VP (VBD left)) (. .)))"),
        ("d2", 1, "Sudia rebel PELL spoke .", "(PERSON,PELL)", "(ROOT (S (NP (NNP Sudia) (NN rebel) (NNP PELL)) (VP (VBD spoke)) (. .)))"),
        ("d3", 1, "Norland minister Pell spoke .", "(PERSON,Pell)", "(ROOT (S (NP (NNP Norland"),
        ("d4", 1, "Uncoded Pell of Sudia met Ruun and Holt .", "(PERSON,Pell),(PERSON,Ruun)(PERSON,Holt)",
         "(ROOT (S (NP (NP (NNP Uncoded) (NNP Pell)) (PP (IN of) (NP (NNP Sudia)))) (VP (VBD met) "
         "(NP (NP (NNP Ruun)) (CC and) (NP (NNP Holt)))) (. .)))"),
    ]
    return spark.createDataFrame([(d, "b1", dt.date(2024, 1, 1), p, str(p), text, parse, ner, None)
                                  for d, p, text, ner, parse in rows], SENTENCE)


def test_codes_named_in_the_same_noun_phrase(spark, sentences, actors):
    agents = spark.createDataFrame([(1, "MINISTER", None, "~GOV"), (2, "REBEL", None, "~REB")],
                                   "entry_no int, phrase string, plural string, code string")
    got = {tuple(r) for r in suggestions.suggest_new_actor_codes(sentences, actors, agents).collect()}
    assert got == {("PELL", 4, "NRL", 1, "GOV", 1), ("RUUN", 1, None, 0, None, 0)}


def test_withheld_people_are_found_again(sentences, actors):
    got = {tuple(r) for r in suggestions.rediscover_withheld_actors(sentences, actors, ["Holt", "HOLT", "Quade"]).collect()}
    assert got == {("HOLT", 1, 1, 1, True), ("QUADE", 0, 0, 0, False)}
