"""Each operator on small made-up rows, odd ones included, against plain Python or known answers."""

from __future__ import annotations

import hashlib
import random
import time
from array import array

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

from newsdesk.llm import archives, byte_pairs, exact, line_templates, main_text, minhash, mixing, quality
from newsdesk.llm import repeated_text

DOCS = "doc_id long, text string, lang string, source string, salt string"


def invented(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, quoted passages, null and empty texts, and a column that operators also use inside."""
    rng = random.Random(4)
    passage = invented(rng, 120)
    texts = [invented(rng, rng.randint(1, 150)) for _ in range(30)]
    texts += [invented(rng, 20) + passage + invented(rng, 20) for _ in range(6)]
    texts += [texts[3], texts[3].upper(), texts[4] + " more", None, "", " \n ", "aé" * 700, passage]
    rows = [(i, t, "en", "src1", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None)], DOCS).repartition(3)


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_exact_duplicates_keep_the_largest_id_even_if_digests_collide(docs):
    rows = docs.collect()
    for digest in (F.xxhash64, lambda text: F.length(text) % 3):
        got = exact.exact_duplicates(docs, digest=digest).collect()
        assert len(got) == len(rows)
        texts = {r.doc_id: lowered(r.text) for r in rows}
        for r in got:
            same = [x.doc_id for x in rows if lowered(x.text) == texts[r.doc_id]]
            assert r.group_size == len(same)
            assert r.keep_id == max((i for i in same if i is not None), default=None)
            assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        words = lowered(text).split()
        return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: r for r in minhash.near_duplicates(docs, words=3, percent=85).collect()}
    assert {i: got[i].component_id for i in sets} == root
    assert {i: got[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("crowded", [100, 2])
def test_clusters_from_one_template_are_told_apart(spark, monkeypatch, crowded):
    """Documents share most words; within a cluster some pairs are similar only through others."""
    monkeypatch.setattr(minhash, "CROWDED", crowded)
    rng = random.Random(9)
    template = invented(rng, 160).split()
    rows = []
    for _ in range(12):
        words = template + invented(rng, 24).split()
        for _ in range(4):
            rows.append((len(rows), " ".join(words)))
            words = words[:-6] + invented(rng, 6 + rng.randrange(4)).split()
    sets = [set(zip(w, w[1:], w[2:])) for w in (text.split() for _, text in rows)]
    root = list(range(len(rows)))
    for _ in rows:
        for a in root:
            for b in range(len(rows)):
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(root))
    assert 1 < len(set(root)) < len(rows)


@pytest.mark.parametrize("crowded", [1000, 3])
def test_repeated_passages_are_cut_everywhere(docs, monkeypatch, crowded):
    compare = repeated_text.repeated_offsets

    def compare_few(pieces, window):
        assert pieces.groupby("group").size().max() <= crowded
        return compare(pieces, window)

    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    monkeypatch.setattr(repeated_text, "repeated_offsets", compare_few)
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen: dict[bytes, int] = {}
    for _, t in rows:
        for i in range(len(t) - 399):
            seen[t[i:i + 400]] = seen.get(t[i:i + 400], 0) + 1
    want = []
    for doc_id, t in rows:
        gone = set()
        for i in range(len(t) - 399):
            if seen[t[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        want.append((doc_id, len(t), len(gone), bytes(b for i, b in enumerate(t) if i not in gone)))
    got = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeated_text.cut_repeated_text(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(n for _, _, n, _ in got) > 5000


def test_surroundings_differ_even_if_hashes_collide(monkeypatch):
    monkeypatch.setattr(repeated_text, "mix", lambda values: values * np.uint64(0))
    rng = random.Random(6)
    texts = [invented(rng, 150).encode()[:400] for _ in range(2)]
    assert len(set(repeated_text.anchors_of(texts, 400)[2])) == 2


def test_tokens_are_those_of_the_public_library():
    ranks = byte_pairs.default_ranks()
    own = byte_pairs.BytePairs(ranks)
    public = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["", "a" * 5000, " " * 999, "naïve ☃ 中文 don't\n\n x"]
    texts += ["".join(rng.choices("aeinrst  .,'é\n12", k=rng.randint(1, 300))) for _ in range(500)]
    for text in texts:
        ids = own.encode(text)
        assert array("I", ids).tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_mix_follows_weights_and_fills_shortages_from_siblings(spark):
    rows = [(i, "w " * 10, "en" if i % 2 else "de", f"s{i % 4}", "x") for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], DOCS)
    got = mixing.mix_sources(docs, {"lang": {"en": 3.0, "de": 1.0}}, "'all'", share=0.5, max_epochs=1)
    tokens = dict(got.groupBy("lang").agg(F.sum("n_tokens")).collect())
    assert tokens["en"] == pytest.approx(15_000, rel=0.02) and tokens["de"] == pytest.approx(5_000, rel=0.02)
    short = mixing.mix_sources(docs, {"lang": {"en": 9.0, "de": 1.0}}, "'all'", share=0.9, max_epochs=1)
    tokens = dict(short.groupBy("lang").agg(F.sum("n_tokens")).collect())
    assert tokens["en"] == 20_000 and tokens["de"] == pytest.approx(16_000, rel=0.02)


def test_mix_keeps_columns_of_any_name(spark):
    rows = [(i, "w " * 10, "en", "s", i, -i, "web", 7) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, slices long, rest long, domain string, end_place long")
    got = mixing.mix_sources(docs, {}, "domain", share=1.0, max_epochs=1)
    assert {(r.doc_id, r.slices, r.rest, r.domain, r.end_place) for r in got.collect()} == {(i, i, -i, "web", 7) for i in range(50)}


def test_lines_that_recur_across_documents_go_but_copies_stay(spark):
    rng = random.Random(2)
    rows = [(i, f"{invented(rng, 9)}\nPage {i} of the daily archive\n{invented(rng, 9)}", "en", "s", "x") for i in range(40)]
    copy = f"{invented(rng, 9)}\n{invented(rng, 9)}"
    rows += [(100 + i, copy, "en", "s", "x") for i in range(30)] + [(200, None, None, None, None)]
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i].n_dropped == 1 and "archive" not in got[i].text for i in range(40))
    assert all(got[100 + i].text == copy for i in range(30)) and got[200].text is None


def test_columns_of_any_name_survive_line_removal(spark):
    rng = random.Random(8)
    own = [invented(rng, 9) for _ in range(20)]
    rows = [(i, f"{line}\nthe same line everywhere", "k", i, "t", 5) for i, line in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, places long, text_id string, n_dropped long")
    got = line_templates.drop_recurring_lines(docs)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(i, line, "k", i, "t", 1) for i, line in enumerate(own)}


def test_every_line_that_documents_share_goes(spark):
    for seed in range(3):
        rng = random.Random(seed)
        shared = [invented(rng, 8) for _ in range(8)]
        own = [[invented(rng, 9) for _ in range(6)] for _ in range(30)]
        rows = [(i, "\n".join([*shared[:4], *lines, *shared[4:]]), "en", "s", "x") for i, lines in enumerate(own)]
        article = [invented(rng, 60).split() for _ in range(3)]
        for i in range(60):  # copies with a few edited words
            edited = [list(line) for line in article]
            for _ in range(3):
                rng.choice(edited)[rng.randrange(60)] = invented(rng, 1)
            rows.append((100 + i, "\n".join(map(" ".join, edited)), "en", "s", "x"))
        got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
        assert all(got[i] == "\n".join(lines) for i, lines in enumerate(own))
        assert all(got[r[0]] == r[1] for r in rows[30:])


def test_lines_count_once_per_document_and_group_of_copies(spark):
    rng = random.Random(5)
    banner, licence = invented(rng, 8), invented(rng, 8)
    own = [[invented(rng, 9) for _ in range(4)] for _ in range(20)]
    rows = [(i, "\n".join([banner, a, banner, b, banner, c, licence, d]), "en", "s", "x") for i, (a, b, c, d) in enumerate(own)]
    article = [invented(rng, 9) for _ in range(4)]
    rows += [(100 + i, "\n".join([*article, licence]), "en", "s", "x") for i in range(90)]
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[i] == "\n".join(lines) for i, lines in enumerate(own))
    assert all(got[100 + i] == "\n".join(article) for i in range(90))


def test_archives_round_trip_with_revisits_in_both_versions(spark):
    def arc(version: bytes, pages: list[tuple[int, bytes]]) -> bytes:
        extra = b"200 - - 0 f.arc " if version == b"2" else b""
        block = version + b" 0 Archive\nfields\n"
        out = b"filedesc://f.arc 0.0.0.0 20240101000000 text/plain " + extra + b"%d\n" % len(block) + block + b"\n"
        for item, html in pages:
            body = b"HTTP/1.1 200 OK\r\nX-Item-Id: %d\r\n\r\n" % item + html
            out += b"http://a b/ 0.0.0.0 20240101000000 text/html " + extra + b"%d\n" % len(body) + body + b"\n"
        return out

    same = "é\r\n\r\n".encode() * 40
    frame = spark.createDataFrame([("one", bytearray(arc(b"1", [(5, same), (2, b"tiny"), (7, b"tiny")]))),
                                   ("two", bytearray(arc(b"2", [(9, same), (3, same), (4, b"")])))], "path string, content binary")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in archives.archive_round_trip(frame).collect()}
    size = len(same)
    assert got == {3: (size, "response", None), 5: (size, "revisit", 3), 9: (size, "revisit", 3),
                   2: (4, "response", None), 7: (4, "response", None), 4: (0, "response", None)}


def test_archive_records_without_an_address_are_read():
    data = (b"filedesc://f.arc 0.0.0.0 20240101000000 text/plain 12\n1 0 Archive\n\n"
            b" 0.0.0.0 20240101000000 text/html 6\n\r\n\r\nhi\n")
    assert [(fields["url"], payload) for _, fields, _, payload in archives.arc_records(data)] == [("", b"hi")]


def test_main_text_of_unseen_layouts(spark):
    model = main_text.BlockField().train(main_text.labelled_pages())
    pages = main_text.labelled_pages(200, seed=77)
    wrong = sum(a != b for blocks, labels in pages for a, b in zip(labels, model.decode(blocks)))
    assert wrong < 0.01 * sum(len(labels) for _, labels in pages)
    html = ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p><b>One\n two.<br>Three.<p>Four.</article>"
            "<footer>&copy; us</footer><script>var x = '</p>';</script>")
    frame = spark.createDataFrame([(1, html), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(frame, model).collect()}
    assert got == {1: ("A & B One two. Three. Four.", 27), 2: ("", 0), 3: ("", 0)}


def test_quality_scores_of_held_out_documents(spark, small_dir):
    got = quality.document_quality_job(spark, small_dir)
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    held = got.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.9 * len(held)
    assert got.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


@pytest.mark.parametrize("page, blocks, text", [
    ('<a href="x ' * 40_000, 1, '<a href="x'), ("<a '>' " * 40_000, 1, "'"), ("<foo>" * 30_000 + "</bar>" * 30_000 + "x", 1, "x"),
    ("<p title='it>text " + "<p>more</p>" * 30_000, 30_001, "text"), ("<!-- " * 50_000 + "<p>x", 0, "")])
def test_malformed_pages_take_time_in_proportion_to_their_length(page, blocks, text):
    # Pages are deliberately broken for the test: tags, quotes and comments that never close.
    start = time.monotonic()
    found = main_text.blocks_of(page)
    assert len(found) == blocks and (not found or found[0].text.startswith(text))
    assert time.monotonic() - start < 10
