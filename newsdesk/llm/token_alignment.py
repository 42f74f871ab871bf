"""Align the tokens of two tokenizers on the same text, and count which tokens end together.

Both tokenizers cut the same bytes. Where a token of each ends at one byte,
both sequences can be cut: the tokens between two such places form a group,
and the two tokens that end there are linked. As linked tokens end together,
the shorter is a suffix of the longer. So the pairs that can ever be linked
follow from the two vocabularies alone, and their number is below the
vocabularies' total length in bytes, whatever the corpus.

No token of either reaches over the start of a word, so words are aligned one
by one, and each distinct word once for many texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, count

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsdesk.llm.byte_pairs import SPLIT_PATTERN
from newsdesk.llm.hashing import chunks
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
#: The fast encoder's split pattern runs out of stack on very long white space.
LONG_SPACE = re.compile(r"\s{1000}")
#: A single space between other characters, where a new token starts in both vocabularies.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
KEPT_WORDS = 350_000


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """A byte-level tokenizer (A) and a piece tokenizer (B), from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_letters()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(c in letters for c in token):
                self.bytes_a[number] = bytes(letters[c] for c in token)
        # Ids of this vocabulary follow its merges, so a faster encoder may read them as ranks.
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, special_tokens={},
                                      mergeable_ranks={token: n for n, token in enumerate(self.bytes_a) if token})
        self.bytes_b = []
        for number in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(number)
            byte = BYTE_PIECE.fullmatch(piece)
            if "▁" in piece.lstrip("▁"):
                raise ValueError(f"piece {piece!r} reaches over the start of a word")
            self.bytes_b.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.lengths_a, self.lengths_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.names_a, self.names_b = list(map(str, range(len(self.bytes_a)))), list(map(str, range(len(self.bytes_b))))
        self.known_pairs = self.pairs()
        self.words: dict[str, tuple[int, int, str, bytes]] = {}

    def pairs(self) -> np.ndarray:
        """All pairs that can be linked, as sorted ``a << 32 | b``."""
        by_bytes: tuple[dict[bytes, list[int]], dict[bytes, list[int]]] = ({}, {})
        for side, tokens in zip(by_bytes, (self.bytes_a, self.bytes_b)):
            for number, token in enumerate(tokens):
                side.setdefault(token, []).append(number)
        found = set()
        for number, token in enumerate(self.bytes_a):
            for i in range(len(token)):
                found.update(number << 32 | b for b in by_bytes[1].get(token[i:], ()))
        for number, token in enumerate(self.bytes_b):
            for i in range(len(token)):
                found.update(a << 32 | number for a in by_bytes[0].get(token[i:], ()))
        return np.array(sorted(found), np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Token ids of A and B for each text, both empty if either doesn't give back a space and the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            text = " " + text
            if LONG_SPACE.search(text):
                a = self.a.encode(text, add_special_tokens=False).ids
            else:
                a = self.fast.encode_ordinary(text)
            data = text.encode()
            same = (len(data) > 1 and b"".join(map(self.bytes_a.__getitem__, a)) == data
                    and b"".join(map(self.bytes_b.__getitem__, b)) == data)
            yield (a, b) if same else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[str, list[int]]:
        """The groups as ``a1,a2|b1;a3|b2,b3``, and the linked pairs as ``a << 32 | b``."""
        last_a = dict(zip(accumulate(map(self.lengths_a.__getitem__, a)), count()))
        last_b = dict(zip(accumulate(map(self.lengths_b.__getitem__, b)), count()))
        names_a, names_b = self.names_a, self.names_b
        groups, links, i, j = [], [], 0, 0
        for end in sorted(last_a.keys() & last_b.keys()):
            m, n = last_a[end], last_b[end]
            left = names_a[a[m]] if m == i else ",".join([names_a[t] for t in a[i:m + 1]])
            right = names_b[b[n]] if n == j else ",".join([names_b[t] for t in b[j:n + 1]])
            groups.append(f"{left}|{right}")
            links.append(a[m] << 32 | b[n])
            i, j = m + 1, n + 1
        return ";".join(groups), links

    def learn(self, words: list[str]) -> None:
        """Keep sizes, groups and links of new words, the links as packed places in ``known_pairs``."""
        coded = list(self.encode(words))
        aligned = [self.align(a, b) for a, b in coded]
        places = np.searchsorted(self.known_pairs, list(chain.from_iterable(links for _, links in aligned)))
        packed, at = places.astype("<i4").tobytes(), 0
        for word, (a, b), (groups, links) in zip(words, coded, aligned):
            self.words[word] = len(a), len(b), groups, packed[at:(at := at + 4 * len(links))]

    def align_texts(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """Sizes, groups and links of whole texts; without tokens if either tokenizer changes a part of the text."""
        cut = [WORD_START.split(text) for text in texts]
        self.learn(list(set(chain.from_iterable(cut)).difference(self.words)))
        for text, parts in zip(texts, cut):
            sizes_a, sizes_b, groups, links = zip(*map(self.words.__getitem__, parts))
            yield (sum(sizes_a), sum(sizes_b), ";".join(groups), b"".join(links)) if text and all(sizes_a) else (0, 0, "", b"")
        if len(self.words) > KEPT_WORDS:
            self.words.clear()


@lru_cache(maxsize=1)
def aligner_of(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner for two vocabularies, kept with its words for a worker's next task."""
    return Aligner(byte_level, pieces)


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """``(doc_id, n_a, n_b, n_groups, groups, links)`` for every row of ``docs``.

    ``groups`` lists the aligned tokens as text. ``links`` packs, as
    little-endian 32-bit integers, each linked pair's place in
    ``Aligner.known_pairs``. Texts that are null or empty, or that one of the
    tokenizers changes, have no tokens: zeros and empty values. Repeated rows
    are treated alike; other columns are ignored.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = aligner_of(byte_level, pieces)
        for batch in batches:
            texts = batch["text"].tolist()
            for first, run in chunks(map(str.encode, texts)):
                out = pd.DataFrame(aligner.align_texts(texts[first:first + len(run)]),
                                   columns=["n_a", "n_b", "groups", "links"])
                out["n_groups"] = out["links"].map(len) // 4
                out["doc_id"] = batch["doc_id"].iloc[first:first + len(run)].array
                yield out

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        align, f"doc_id {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def count_pairs(aligned: DataFrame, size: int) -> np.ndarray:
    """How many links of the corpus hold each of ``size`` pairs.

    Tasks count their own links and Spark adds them up, so the driver gets one
    number per pair of the vocabularies, whatever the corpus.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch["links"]), "<i4")
            total += np.bincount(links, minlength=size)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"pair": used, "n": total[used]})

    found = aligned.select("links").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    rows = found.toPandas()
    total = np.zeros(size, np.int64)
    total[rows["pair"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return total


def score_links(aligned: DataFrame, pairs: np.ndarray) -> DataFrame:
    """Add ``n_best``, the links whose pair is the commonest of its B token, and ``count_sum``, over all links."""
    total = count_pairs(aligned, len(pairs))
    token_b = pairs & 0xFFFFFFFF
    highest = np.zeros(int(token_b.max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, token_b, total)
    table = aligned.sparkSession.sparkContext.broadcast((total, total == highest[token_b]))

    @F.pandas_udf("struct<n_best:long,count_sum:long>")
    def score(links: pd.Series) -> pd.DataFrame:
        counts, best = table.value
        places = [np.frombuffer(packed, "<i4") for packed in links]
        return pd.DataFrame({"n_best": [int(best[p].sum()) for p in places],
                             "count_sum": [int(counts[p].sum()) for p in places]}, dtype="int64")

    return aligned.withColumn("score", score("links")).select("*", "score.*").drop("score")


def token_alignment(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """Sizes, links and a digest of the groups of each document's alignment, and how usual its links are."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = materialize(align_tokens(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups"),
                          "token-links")
    return score_links(aligned, aligner_of(byte_level, pieces).known_pairs).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def read_tokenizers(folder: str) -> tuple[str, bytes]:
    """The English byte-level vocabulary and the piece model in ``folder``; tasks get their contents."""
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as text, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return text.read(), model.read()


def token_alignment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of ``documents`` under the two vocabularies in ``$TOKENIZER_DIR``, aligned."""
    return token_alignment(read_table(spark, tables_dir, "documents"), *read_tokenizers(os.environ["TOKENIZER_DIR"]))
