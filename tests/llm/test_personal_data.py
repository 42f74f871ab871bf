"""Personal data as written against plain patterns, and disguised forms by their place in the text.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from newsdesk.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind: str, text: str) -> bool:
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_plain_spans_match_the_patterns():
    rng, found = random.Random(1), 0
    for _ in range(30_000):
        text = "".join(rng.choices("ab@.1 2+-(0", k=rng.randint(1, 40)))
        want = [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]
        assert list(map(tuple, personal_data.plain_spans(text))) == want
        found += len(want)
    assert found > 1000


@pytest.mark.parametrize("kind, hidden", [
    ("email", "jane.doe (at) example dot org"), ("email", "jane dot doe [at] mail [dot] example [dot] com"),
    ("email", "jane at example dot com"), ("email", "jаnе@exаmple.com"), ("email", "ja​ne@exa­mple.com"),
    ("email", "ｊａｎｅ＠ｅｘａｍｐｌｅ．ｏｒｇ"), ("phone", "plus four nine one seven zero one two three four five six"),
    ("phone", "+4 9 one seven zero 12345 six"), ("card", "four" + " one" * 15), ("ip", "one nine two dot one six eight dot zero dot one"),
])
def test_disguised_data_is_found_where_it_stands(kind, hidden):
    text = f"Ça va, 中文: {hidden}, and so on."
    start = text.index(hidden)
    assert (kind, start, start + len(hidden), False) in personal_data.all_spans(text)


@pytest.mark.parametrize("text", ["meet me at the dot com office", "one two three, at last", "un deux trois. Look at point two",
                                  "version 1.2.3 at 10:30 [dot]", "почта@ и всё", "", " \n "])
def test_clean_text_has_none(text):
    assert personal_data.all_spans(text) == []


def test_long_texts_take_linear_time():
    for part in ("a", "1", " ", "@", "1.", "+1", "(at) ", "a.", "one ", "- "):
        personal_data.all_spans(part * (200_000 // len(part)))


def test_rows_keep_their_columns(spark):
    docs = spark.createDataFrame([(1, "a@b.cd", 7), (None, None, None), (1, "a@b.cd", 7)], "doc_id long, text string, plain int")
    got = personal_data.find_personal_data(docs)
    assert got.columns == ["doc_id", "text", "plain", "personal_data"]
    assert sorted(len(r.personal_data) for r in got.collect()) == [0, 1, 1]
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
