"""Tree navigation inside one sentence row.

A parsed sentence carries its constituents as an array ``nodes`` whose
index is ``node_id``, and the child ids of each node as ``kids``. These
helpers build column expressions that look up a node, its children or its
ancestors within those arrays, so structural
questions (the verb of a phrase, the subject of a clause, the nearest noun
phrase above a word) are answered per row, without joins or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

NODES = "nodes"
KIDS = "kids"


def node(node_id: Column) -> Column:
    """The node with this id (null for a null id)."""
    return F.when(node_id.isNotNull(), F.try_element_at(F.col(NODES), node_id + 1))


def label_of(node_id: Column) -> Column:
    return node(node_id)["label"]


def parent_of(node_id: Column) -> Column:
    return node(node_id)["parent_id"]


def children(node_id: Column, where: Callable[[Column], Column] | None = None) -> Column:
    """Children of ``node_id`` in order, optionally filtered (needs the ``kids`` index)."""
    ids = F.coalesce(F.when(node_id.isNotNull(), F.try_element_at(F.col(KIDS), node_id + 1)),
                     F.array().cast("array<int>"))
    found = F.transform(ids, lambda i: F.element_at(F.col(NODES), i + 1))
    return found if where is None else F.filter(found, where)


def first_child(node_id: Column, where: Callable[[Column], Column]) -> Column:
    """The first child matching ``where``, or null."""
    return F.try_element_at(children(node_id, where), F.lit(1))


def child_ids(node_id: Column, where: Callable[[Column], Column]) -> Column:
    return F.transform(children(node_id, where), lambda n: n["node_id"])


def word_upper(n: Column) -> Column:
    return F.upper(n["word"])


def nearest_ancestor(start: Column, depth: Column, labels: list[str]) -> Column:
    """The nearest ancestor of node ``start`` (itself excluded) whose label is in ``labels``."""
    init = F.struct(parent_of(start).alias("cur"), F.lit(None).cast("int").alias("found"))

    def step(acc: Column, _: Column) -> Column:
        hit = acc["found"].isNull() & acc["cur"].isNotNull() & label_of(acc["cur"]).isin(labels)
        return F.struct(
            F.when(acc["found"].isNull() & ~hit, parent_of(acc["cur"])).otherwise(acc["cur"]).alias("cur"),
            F.when(hit, acc["cur"]).otherwise(acc["found"]).alias("found"))

    steps = F.sequence(F.lit(1), F.greatest(depth, F.lit(1)))
    return F.aggregate(steps, init, step, lambda acc: acc["found"])
