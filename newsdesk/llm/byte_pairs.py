"""Byte-level BPE tokens by reduction over a tree, for any vocabulary of ranked byte strings.

Text is split by a pattern, and each piece is encoded on its own. A piece is
halved until its parts are short, the parts are encoded by merging the
lowest-ranked neighbours, and encoded halves are joined. Joining re-encodes a
window of tokens around the seam. Byte-pair encoding has the property that a
sequence of tokens is the encoding of its bytes exactly if every two
neighbours are the encoding of theirs. So the window has grown enough once
its outermost new tokens pass that test with the tokens next to them; all
tokens further out are then proven right.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.sources.tables import read_table

#: How the texts of ranked 50k vocabularies are split into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 8
#: Results kept of each kind. Rare ones are cheap to make again, and every worker process keeps its own.
KEPT_PIECES = 100_000


class BytePairs:
    """Encoder and decoder for the ranks in ``lines``: a base64 token and its id on each line."""

    def __init__(self, lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pieces: dict[str, array] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.windows: dict[bytes, list[int]] = {}

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a byte string by its merges alone: join the lowest-ranked neighbours until none is a token."""
        ranks, end = self.ranks, len(data)
        parts: list[bytes | None] = [data[i:i + 1] for i in range(end)]
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := data[i:i + 2]) in ranks]
        heapify(waiting)
        while waiting:
            _, i, pair = heappop(waiting)
            j = after[i]
            if parts[i] is None or j == end or len(parts[i]) + len(parts[j]) != len(pair):
                continue  # one of the two has been merged meanwhile
            parts[i], parts[j] = pair, None
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (longer := pair + parts[k]) in ranks:
                    heappush(waiting, (ranks[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := parts[h] + pair) in ranks:
                heappush(waiting, (ranks[longer], h, longer))
        return [ranks[p] for p in parts if p is not None]

    def short(self, data: bytes) -> list[int]:
        """As ``merged``, for strings so short that they recur."""
        known = self.windows.get(data)
        if known is None:
            if len(self.windows) >= KEPT_PIECES:
                self.windows.clear()
            known = self.windows[data] = self.merged(data)
        return known

    def settled(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their bytes are encoded together."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= KEPT_PIECES:
                self.pairs.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """The tokens of two encoded neighbours together."""
        if self.settled(left[-1], right[0]):
            return left + right
        i, j = len(left) - 1, 1
        while True:
            window = b"".join(map(self.tokens.__getitem__, chain(left[i:], right[:j])))
            tokens = self.short(window) if len(window) <= 3 * LEAF_BYTES else self.merged(window)
            left_open = i > 0 and not self.settled(left[i - 1], tokens[0])
            right_open = j < len(right) and not self.settled(tokens[-1], right[j])
            if not left_open and not right_open:
                return left[:i] + tokens + right[j:]
            i = max(0, i - (len(left) - i)) if left_open else i
            j = min(len(right), 2 * j) if right_open else j

    def tree(self, data: bytes) -> list[int]:
        """Tokens of a piece of any length: the joined tokens of its halves."""
        if len(data) <= LEAF_BYTES:
            return self.short(data)
        half = len(data) // 2
        return self.joined(self.tree(data[:half]), self.tree(data[half:]))

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        pieces = self.split(text)
        known = self.pieces
        if len(known) > KEPT_PIECES:
            known.clear()
        for piece in set(pieces).difference(known):
            data = piece.encode()
            known[piece] = (self.ranks[data],) if data in self.ranks else tuple(self.tree(data))
        ids = array("I", chain.from_iterable(map(known.__getitem__, pieces)))
        return ids.tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The bytes of packed ids: those of the first half, then those of the second."""
        if len(ids) <= 16_384:
            return b"".join(map(self.tokens.__getitem__, array("I", ids)))
        half = len(ids) // 8 * 4
        return self.decode(ids[:half]) + self.decode(ids[half:])


def read_ranks(path: str) -> bytes:
    """The vocabulary file at ``path``; tasks get its content, not its path."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, ranks: bytes, text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add ``token_ids`` (packed little-endian 32-bit ids) and ``n_tokens`` to every row of ``docs``.

    Null texts count as empty and have no tokens. Existing columns of those
    two names are replaced, all others pass through.
    """
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(ranks, pattern)
        for texts in batches:
            yield texts.map(pairs.encode)

    return (docs.withColumn("token_ids", encode(F.coalesce(F.col(text_column), F.lit(""))))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def decode_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``token_ids`` stand for; null ids have none."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(ranks)
        for ids in batches:
            yield ids.map(pairs.decode)

    return docs.withColumn("decoded", decode(F.coalesce("token_ids", F.lit(b""))))


def token_round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: digests of each text's ids and of what they decode to."""
    coded = decode_tokens(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ``documents`` under the 50k vocabulary in ``$TOKENIZER_DIR``."""
    return token_round_trip(read_table(spark, tables_dir, "documents"), default_ranks())


def default_ranks() -> bytes:
    """The English 50k vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    import os

    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
