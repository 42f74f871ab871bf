"""Connected components of links between documents, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdesk.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` for every id in ``links``, with the component's smallest id.

    ``links`` has columns ``a`` and ``b``. Each pass ties the larger
    neighbours of every id, and then its smaller ones, to the smallest id
    among them; after about log(n) passes every id points at its component's
    smallest. Links never leave the executors, a hot id is one row on the
    side that it is joined with, and each pass is written to shared storage,
    so a lost executor doesn't repeat earlier passes. Links with a null end
    and links of an id with itself add nothing.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a IS NOT NULL AND b IS NOT NULL AND u > v").distinct(), "component-links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionAll(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct())
        before = state
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(
            smaller.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), "component-links")
