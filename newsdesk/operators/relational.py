"""Relational building blocks shared by the jobs.

Each function is a thin, declarative composition of DataFrame operations so
that Catalyst keeps its freedom to push filters, prune columns and choose
join strategies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are left to
    the planner, which then shuffles both sides (and AQE may still broadcast
    at run time when the measured size allows it).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def average_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "avg") -> DataFrame:
    """Plain mean of ``value`` per key with no minimum count; nulls ignored."""
    return df.groupBy(*keys).agg(F.avg(value).alias(name))


def sum_count_by_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Partial sums for a later mean: ``value_sum`` and ``value_n`` (non-null count).

    Pre-aggregating before a join keeps hot keys from flooding one task: each
    key leaves this step as one row whatever its number of input rows.
    """
    return df.groupBy(*keys).agg(
        F.sum(value).alias(f"{value}_sum"),
        F.count(value).alias(f"{value}_n"),
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows by ``order``; optionally numbered 1..k.

    ``orderBy().limit()`` runs as a distributed top-k (each task keeps k rows),
    so only k rows per task ever move. The numbering runs on those k rows.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                      rank_col: str = "_rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``.

    A row_number filter that Spark plans as a group limit, so each task
    keeps at most ``n`` rows per group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n).drop(rank_col)


def contains_text(column: str, text: str) -> Column:
    """Case-sensitive substring test; null input never matches."""
    return F.coalesce(F.col(column).contains(text), F.lit(False))


def matches_text(column: str, include: str, exclude: str | None = None) -> Column:
    """Whole-string pattern test with an optional ``AND NOT``; null input never matches.

    ``rlike`` searches, so the patterns are anchored here to match the whole value.
    """
    def whole(pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(f"^(?:{pattern})$"), F.lit(False))

    test = whole(include)
    return test & ~whole(exclude) if exclude else test


def project_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Pick, trim and cast columns: ``{new_name: "source_column:type"}`` (type optional)."""
    cols = []
    for name, spec in columns.items():
        source, _, kind = spec.partition(":")
        value = F.col(source)
        if kind:
            value = F.trim(value).try_cast(kind) if kind != "string" else F.trim(value)
        cols.append(value.alias(name))
    return df.select(*cols)


def join_first_match(left: DataFrame, right: DataFrame, key: str, right_order: Sequence[str]) -> DataFrame:
    """Inner join that keeps one ``right`` row per key (the first by ``right_order``)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in right_order])
    one = right.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
    return left.join(one, key, "inner")


def bag_of_rows(df: DataFrame, key: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key with the sorted array of its rows as structs of ``columns``."""
    fields = list(columns or df.columns)
    return df.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def cogroup(left: DataFrame, right: DataFrame, key: str, keys: DataFrame,
            left_name: str, right_name: str) -> DataFrame:
    """One row per key in ``keys`` with a bag from each side; a missing side is ``[]``.

    ``keys`` must be small and chosen first: only rows of those keys are
    collected, so the size of the bags is bounded by the selected groups.
    """
    small = F.broadcast(keys.select(key))
    l_bag = bag_of_rows(left.join(small, key, "left_semi"), key, left_name, left.columns)
    r_bag = bag_of_rows(right.join(small, key, "left_semi"), key, right_name, right.columns)
    l_type = l_bag.schema[left_name].dataType.simpleString()
    r_type = r_bag.schema[right_name].dataType.simpleString()
    return (keys.select(key)
            .join(l_bag, key, "left")
            .join(r_bag, key, "left")
            .select(key,
                    F.coalesce(F.col(left_name), F.array().cast(l_type)).alias(left_name),
                    F.coalesce(F.col(right_name), F.array().cast(r_type)).alias(right_name)))
