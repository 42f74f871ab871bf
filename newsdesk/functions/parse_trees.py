"""Bracketed Penn Treebank parses as column expressions.

Leaves come from one regular expression. Trees are read from whole batches of
parses at once, as array operations over their bytes, so a sentence costs
time in proportion to its length. Each sentence stays inside its own row:
building the node table needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF = r"\(([^()\s]+)\s+([^()\s]+)\)"

NODES_TYPE = ("array<struct<node_id:int,parent_id:int,depth:int,label:string,first_token:int,"
              "last_token:int,word:string>>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression used inside a lambda is otherwise recomputed for every
    element; binding it as the lambda variable of a one-element array keeps
    it to a single evaluation per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def leaves(parse: Column | str) -> Column:
    """``array<struct<tag, word>>`` of the innermost ``(TAG word)`` pairs, in order."""
    p = _col(parse)
    return F.arrays_zip(F.regexp_extract_all(p, F.lit(LEAF), 1).alias("tag"),
                        F.regexp_extract_all(p, F.lit(LEAF), 2).alias("word"))


def normalized_parse(parse: Column | str) -> Column:
    """Single-spaced, upper-case parse without an outer ``(ROOT ...)`` or ``( ...)`` wrapper."""
    folded = F.trim(F.regexp_replace(_col(parse), r"\s+", " "))
    n = F.length(folded)
    unwrapped = (F.when(folded.startswith("(ROOT ") & folded.endswith(")"), F.substring(folded, F.lit(7), n - 7))
                 .when(folded.startswith("( ") & folded.endswith(")"), F.substring(folded, F.lit(3), n - 3))
                 .otherwise(folded))
    return F.upper(F.trim(unwrapped))


def _texts(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Strings of these byte lengths, one after the other in ``data``."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(data.tobytes())).cast(pa.string())


@dataclass
class Trees:
    """The constituents of a batch of sentences as flat arrays, in text order.

    Nodes refer to each other by place. One more place at the end stands for
    "none": a missing node is -1, and whatever is looked up for it is -1 or false.
    """
    counts: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    label: np.ndarray
    labels: list[str]
    first_token: np.ndarray
    last_token: np.ndarray
    word: np.ndarray
    words: list[str]

    def __post_init__(self) -> None:
        self.start = np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.upper = [w.upper() for w in self.words]

    def labelled(self, test: Callable[[str], bool]) -> np.ndarray:
        """Whether each node's label passes ``test``."""
        return np.array([*map(test, self.labels), False], bool)[self.label]

    def worded(self, words: Collection[str]) -> np.ndarray:
        """Whether each node is a leaf with one of these upper-case words."""
        return np.array([*(w in words for w in self.upper), False], bool)[self.word]

    def first_child(self, chosen: np.ndarray) -> np.ndarray:
        """Each node's first child among the ``chosen`` nodes."""
        return self._child(np.flatnonzero(chosen & (self.parent >= 0))[::-1])

    def last_child(self, chosen: np.ndarray) -> np.ndarray:
        """Each node's last child among the ``chosen`` nodes."""
        return self._child(np.flatnonzero(chosen & (self.parent >= 0)))

    def _child(self, nodes: np.ndarray) -> np.ndarray:
        found = np.full(len(self.parent), -1)
        found[self.parent[nodes]] = nodes
        return found

    def children(self, of: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``chosen`` children of the nodes in ``of``, in order: the row in ``of``, and the child."""
        nodes = np.flatnonzero(chosen & (self.parent >= 0))
        nodes = nodes[np.argsort(self.parent[nodes], kind="stable")]
        low = np.searchsorted(self.parent[nodes], of)
        counts = np.searchsorted(self.parent[nodes], of, "right") - low
        rows = np.repeat(np.arange(len(of)), counts)
        return rows, nodes[np.arange(len(rows)) + (low - np.cumsum(counts) + counts)[rows]]

    def per_sentence(self, nodes: np.ndarray) -> np.ndarray:
        """How many of these nodes each sentence has."""
        edges = np.concatenate([[0], np.cumsum(self.counts)])
        return np.diff(np.searchsorted(np.sort(nodes), edges))

    def ids(self, nodes: np.ndarray) -> pa.Array:
        """Ids count from the first node of the sentence."""
        return pa.array(nodes - np.append(self.start, 0)[nodes], pa.int32(), mask=nodes < 0)

    def tags(self, nodes: np.ndarray) -> pa.Array:
        return pa.array(self.labels, pa.string()).take(pa.array(self.label[nodes], mask=nodes < 0))

    def texts(self, nodes: np.ndarray, upper: bool = True) -> pa.Array:
        """The words of these nodes; null where there is none."""
        word = self.word[nodes]
        return pa.array(self.upper if upper else self.words, pa.string()).take(pa.array(word, mask=word < 0))


def read_trees(parses: pa.Array) -> Trees:
    """The trees of a batch of parses; see :func:`constituents`."""
    size = len(parses)
    strings = pc.fill_null(parses, "").cast(pa.large_string())
    edges = np.frombuffer(strings.buffers()[1], np.int64)[strings.offset:strings.offset + size + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    edges = edges - edges[0]

    # Runs of plain characters: the label right after an opening bracket, else a word.
    opening, closing = data == ord("("), data == ord(")")
    plain = ~(opening | closing | (data == ord(" ")) | ((data >= 9) & (data <= 13)))
    inside = np.ones(len(data), bool)
    inside[edges[:-1][edges[:-1] < len(data)]] = False
    begins = plain & ~(inside & np.roll(plain, 1))
    run = np.cumsum(begins) - 1
    lengths = np.bincount(run[plain], minlength=int(begins.sum()))
    is_label = (inside & np.roll(opening, 1))[begins]
    in_label = np.zeros(len(data), bool)
    in_label[plain] = is_label[run[plain]]
    word_begins = begins & ~in_label

    # Brackets and words in text order, each with its sentence and the number of brackets open after it.
    at = np.flatnonzero(opening | closing | word_begins)
    counts = np.diff(np.searchsorted(at, edges))
    sentence = np.repeat(np.arange(size), counts)
    step = opening[at].astype(np.int64) - closing[at]
    total = np.concatenate([[0], np.cumsum(step)])
    first = np.concatenate([[0], np.cumsum(counts)])
    level = total[1:] - total[first[:-1]][sentence]
    bad = total[first[1:]] != total[first[:-1]]
    bad[sentence[level < 0]] = True
    is_word = word_begins[at]
    position = np.concatenate([[0], np.cumsum(is_word)])
    position = position[1:] - position[first[:-1]][sentence]

    # A bracket or word belongs to the last node that was opened before it one level up.
    opens = np.flatnonzero(step > 0)
    owner_of = np.argsort(level[opens], kind="stable")
    keys = level[opens][owner_of] * (len(at) + 1) + opens[owner_of]

    def owner(events: np.ndarray, levels: np.ndarray) -> np.ndarray:
        found = np.searchsorted(keys, levels * (len(at) + 1) + events) - 1
        known = (levels > 0) & ~bad[sentence[events]]
        return np.where(known, owner_of[np.where(known, found, 0)] if len(opens) else -1, -1)

    parent = owner(opens, level[opens] - 1)
    closes, words = np.flatnonzero(step < 0), np.flatnonzero(is_word)
    closed, holder = owner(closes, level[closes] + 1), owner(words, level[words])
    last_token = np.zeros(len(opens), np.int64)
    last_token[closed[closed >= 0]] = position[closes[closed >= 0]]
    held = np.bincount(holder[holder >= 0], minlength=len(opens))
    bad[sentence[opens[held > 1]]] = True
    word_of = np.full(len(opens), -1)
    word_of[holder[holder >= 0]] = np.flatnonzero(holder >= 0)

    label_lengths = np.zeros(len(opens), np.int64)
    after = at[opens] + 1
    labelled = np.flatnonzero(in_label[np.minimum(after, len(data) - 1)] & (after < len(data)) & inside[np.minimum(after, len(data) - 1)])
    label_lengths[labelled] = lengths[is_label]
    labels = _texts(data[in_label], label_lengths)
    labels = pc.if_else(pc.equal(labels, "MD"), "VB", labels)
    all_words = _texts(data[plain & ~in_label], lengths[~is_label])

    # Trees that can't be read are left out; the others' nodes move up.
    kept = np.flatnonzero(~bad[sentence[opens]])
    place = np.full(len(opens) + 1, -1)
    place[kept] = np.arange(len(kept))
    tag, text = labels.dictionary_encode(), all_words.dictionary_encode()
    codes = np.append(text.indices.to_numpy(zero_copy_only=False), -1)

    def ended(values: np.ndarray) -> np.ndarray:
        return np.append(values[kept], -1).astype(np.int64)

    return Trees(
        counts=np.bincount(sentence[opens][kept], minlength=size), parent=np.append(place[parent[kept]], -1),
        depth=ended(level[opens] - 1), label=ended(tag.indices.to_numpy(zero_copy_only=False)), labels=tag.dictionary.to_pylist(),
        first_token=ended(position[opens] + 1), last_token=ended(last_token), word=ended(codes[word_of]), words=text.dictionary.to_pylist())


def lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    """Lists of these lengths, one after the other in ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def structs(**fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def node_lists(trees: Trees) -> pa.Array:
    """Per sentence its constituents, as ``NODES_TYPE``."""
    nodes = np.arange(len(trees.parent) - 1)
    return lists(trees.counts, structs(
        node_id=trees.ids(nodes), parent_id=trees.ids(trees.parent[nodes]), depth=pa.array(trees.depth[nodes], pa.int32()),
        label=trees.tags(nodes), first_token=pa.array(trees.first_token[nodes], pa.int32()),
        last_token=pa.array(trees.last_token[nodes], pa.int32()), word=trees.texts(nodes, upper=False)))


def kid_lists(trees: Trees) -> pa.Array:
    """Per sentence the child ids of each node."""
    nodes = np.arange(len(trees.parent) - 1)
    rows, kids = trees.children(nodes, trees.parent >= 0)
    return lists(trees.counts, lists(np.bincount(rows, minlength=len(nodes)), trees.ids(kids)))


def token_lists(trees: Trees) -> pa.Array:
    """Per sentence its words in upper case."""
    leaf = np.flatnonzero(trees.word >= 0)
    return lists(trees.per_sentence(leaf), trees.texts(leaf))


def token_phrases(trees: Trees) -> pa.Array:
    """Per sentence the nearest noun phrase above each word."""
    leaf, noun_phrase = np.flatnonzero(trees.word >= 0), trees.labelled("NP".__eq__)
    above = trees.parent[leaf]
    while len(rest := np.flatnonzero((above >= 0) & ~noun_phrase[above])):
        above[rest] = trees.parent[above[rest]]
    return lists(trees.per_sentence(leaf), trees.ids(above))


#: What can be read from a parse: the type of each part, and the function that makes it.
TREE_PARTS = {
    "nodes": (NODES_TYPE, node_lists), "kids": ("array<array<int>>", kid_lists),
    "tokens": ("array<string>", token_lists), "token_np": ("array<int>", token_phrases),
}


def sentence_tree(parse: Column | str, parts: Mapping[str, tuple[str, Callable[[Trees], pa.Array]]] = TREE_PARTS) -> Column:
    """A struct of ``size``, the number of constituents, and the given parts of a parse.

    ``nodes`` are its :func:`constituents`, ``kids`` the child ids of each
    node, ``tokens`` its words in upper case, and ``token_np`` the nearest
    noun phrase above each word. Null for a null parse.
    """
    makers = {name: make for name, (_, make) in parts.items()}

    @F.arrow_udf("struct<size:int," + ",".join(f"{name}:{kind}" for name, (kind, _) in parts.items()) + ">")
    def tree(parses: pa.Array) -> pa.Array:
        trees = read_trees(parses)
        made = {name: make(trees) for name, make in makers.items()}
        return pa.StructArray.from_arrays([pa.array(trees.counts, pa.int32()), *made.values()], ["size", *made], mask=parses.is_null())

    # Otherwise a filter on the tree would read all parses a second time.
    return tree.asNondeterministic()(_col(parse))


def constituents(parse: Column | str) -> Column:
    """``array<struct<node_id, parent_id, depth, label, first_token, last_token, word>>`` or ``[]``.

    Every opening bracket with a label starts a node, numbered in order;
    the outermost wrapper is node 0 with depth 0 and no parent. Token
    positions are 1-based leaf positions; ``word`` is set on leaves. ``MD``
    is read as ``VB``. A parse that is unbalanced, or has a node with several
    words of its own, gives an empty array.
    """
    return sentence_tree(parse, {"nodes": TREE_PARTS["nodes"]})["nodes"]
