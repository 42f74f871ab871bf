"""Phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsdesk.llm import phrases
from newsdesk.llm.phrase_trie import PhraseTrie

DOCS = "lang string, text string, id int, words int, n int"


def plain_phrases(rows, least, covered=80, top=2000):
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {q[i:i + k] for q, b in known.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if 100 * b >= covered * f[q[i:i + k]]}
        ranked = []
        for p, a in known.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("trie_phrases, held", [(500_000, 2_000_000), (7, 50)])
def test_phrases_match_a_full_count(spark, monkeypatch, trie_phrases, held):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    monkeypatch.setattr(phrases, "HELD", held)
    rng = random.Random(4)
    rows = [(rng.choice(["en", "de", None]), "".join(
        rng.choices(["a", "B", "é", "été", "x-1"], [9, 5, 3, 2, 1])[0] + rng.choices([" ", "\t ", ", ", "\n"], [9, 2, 1, 1])[0]
        for _ in range(rng.randint(0, 60)))) for _ in range(60)]
    rows += [("en", None), ("fr", ""), ("fr", "a a a a a a a a"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], DOCS).repartition(3)
    got = sorted(map(tuple, phrases.mine_phrases(docs, least=5, top=20).collect()))
    want = plain_phrases(rows, least=5, top=20)
    assert got == want and len(got) > 20


def test_scores_are_exact_beyond_64_bits(spark):
    a, left = 9_000_000_000_000_000, 9_000_000_000_000_001
    row = spark.createDataFrame([(a, left)], "a long, l long")
    assert row.select(phrases.cohesion(row.a, row.l, row.l)).first()[0] == 2_000_000 * a // (2 * left)


def test_no_documents_give_no_phrases(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0


def test_trie_finds_every_phrase():
    rng = np.random.default_rng(1)
    words = np.unique(rng.integers(-2**62, 2**62, 70_000))
    text, pieces = words[(rng.zipf(1.3, 20_000) - 1) % len(words)], np.cumsum(rng.random(20_000) < 0.1)
    for length in range(1, 5):
        known = np.unique(words[(rng.zipf(1.3, (9_000, length)) - 1) % len(words)], axis=0)
        rows = {tuple(p): i for i, p in enumerate(known.tolist())}
        want = [(i, rows[p]) for i in range(len(text) - length + 1)
                if pieces[i] == pieces[i + length - 1] and (p := tuple(text[i:i + length].tolist())) in rows]
        assert list(zip(*map(np.ndarray.tolist, PhraseTrie(known).find(text, pieces)))) == want
