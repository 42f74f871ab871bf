"""Alignment of two tokenizers against a plain computation with the public libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from newsdesk.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    return token_alignment.read_tokenizers(os.environ["TOKENIZER_DIR"])


def plain_alignment(texts, byte_level, pieces):
    """Rows as the operator's, from whole texts and offsets."""
    a_tokens, b_tokens = Tokenizer.from_str(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
    a_tokens.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    links, rows = {}, []
    for doc_id, text in texts:
        cuts, counts = [], []
        if text:
            for ids, tokens in ((a_tokens.encode(" " + text, add_special_tokens=False).ids, "a"), (b_tokens.encode(text), "b")):
                end, ends = 0, {}
                for place, i in enumerate(ids):
                    if tokens == "a":
                        end += len(bytes(letters[c] for c in a_tokens.id_to_token(i)))
                    else:
                        piece = b_tokens.id_to_piece(i)
                        end += 1 if piece.startswith("<0x") else len(piece.replace("▁", " ").encode())
                    ends[end] = place
                cuts.append((ids, ends))
                counts.append(len(ids))
        groups, i, j, pairs = [], 0, 0, []
        if text:
            (a, ends_a), (b, ends_b) = cuts
            for end in sorted(set(ends_a) & set(ends_b)):
                m, n = ends_a[end] + 1, ends_b[end] + 1
                groups.append(",".join(map(str, a[i:m])) + "|" + ",".join(map(str, b[j:n])))
                pairs.append((a[m - 1], b[n - 1]))
                i, j = m, n
        links[doc_id] = pairs
        rows.append((doc_id, *(counts or (0, 0)), len(groups), ";".join(groups)))
    total = Counter(pair for pairs in links.values() for pair in pairs)
    highest = Counter()
    for (_, b), n in total.items():
        highest[b] = max(highest[b], n)
    return [(i, a, b, n, n, sum(total[p] == highest[p[1]] for p in links[i]), sum(total[p] for p in links[i]),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, a, b, n, groups in rows]


def test_alignment_matches_whole_texts(spark, files):
    rng = random.Random(3)
    texts = ["", None, "Hello, world! It's 10.5%", "naïve ☃ 中文\n\n  x  ", "<s> </s> <|endoftext|> <0x41>", " " * 3000 + "end",
             "word" * 2000, " lead and trail ", "tab\tand\x1cother spaces here"]
    texts += ["".join(rng.choices("aeinrsthoul     .,'é\n12", k=rng.randint(1, 300))) for _ in range(200)]
    rows = [*enumerate(texts), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, links int").repartition(3)
    got = token_alignment.token_alignment(docs, *files).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_alignment(rows, *files), key=str)


def test_no_documents_give_no_rows(spark, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.token_alignment(docs, *files).count() == 0
