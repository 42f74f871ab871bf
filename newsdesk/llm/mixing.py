"""Mix documents from many sources to target weights, by budgets that flow down a tree.

The tree's levels are domain, language and source. The token budget is split
among the domains by weight, each domain's share among its languages, and
each language's among its sources. A branch can't be given more than it can
supply: what it lacks goes to its siblings in proportion to their weights,
and only what a whole subtree lacks goes to the siblings of its parent.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
SLICE_ROWS = 5_000
#: Sources ``src0`` to ``src4`` are crawled pages, the next ten are periodicals, the rest reference works.
DOMAIN = """CASE WHEN source RLIKE '^src[0-4]$' THEN 'web' WHEN source RLIKE '^src([5-9]|1[0-4])$' THEN 'periodicals'
            ELSE 'reference' END"""
WEIGHTS = {"domain": {"web": 0.4, "periodicals": 0.35, "reference": 0.25},
           "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The weight of each row's branch at ``level``; 1 for branches that aren't named."""
    named = weights.get(level) or {}
    if not named:
        return F.lit(1.0)
    known = F.create_map(*(F.lit(x) for x in chain(*((k, float(v)) for k, v in named.items()))))
    return F.coalesce(known[F.col(level)], F.lit(1.0))


def share_out(leaves: DataFrame, budget: Column, weights: Mapping[str, Mapping[str, float]]) -> DataFrame:
    """Add ``given``, the tokens that each leaf of the tree contributes.

    ``leaves`` has one row for each domain, language and source, with
    ``room``, the most that it can supply. Siblings are filled to a common
    level of tokens per weight: with them in order of ``room / weight``, the
    level is the highest that the budget, less what earlier siblings can
    supply, reaches over the weights that remain.
    """
    usable = F.lit(True)
    for level in LEVELS:
        usable = usable & (_weight(level, weights) > 0)
    leaves = leaves.withColumn("room", F.when(usable, F.col("room")).otherwise(0))
    given = leaves.select(F.lit(0).alias("root")).distinct().withColumn("given", budget.cast("double"))
    parents = ["root"]
    leaves = leaves.withColumn("root", F.lit(0))
    for level in LEVELS:
        nodes = (leaves.groupBy(*parents, level).agg(F.sum("room").alias("room"))
                 .withColumn("weight", _weight(level, weights)).join(given, parents))
        order = Window.partitionBy(*parents).orderBy(F.expr("room / nullif(weight, 0)").asc_nulls_last(), level)
        earlier = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        remaining = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("reach", (F.col("given") - earlier) / F.nullif(remaining, F.lit(0.0)))
        filled = F.max("reach").over(Window.partitionBy(*parents)) * F.col("weight")
        tokens = F.floor(F.greatest(F.coalesce(filled, F.lit(0.0)), F.lit(0.0)) + 1e-6)
        given = nodes.select(*parents, level, F.least("room", tokens).alias("given"))
        parents = [*parents, level]
    return leaves.join(given, parents).drop("root")


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], domain: str,
                share: float = 0.5, max_epochs: int = 2, seed: int = 11) -> DataFrame:
    """Pick documents so that their tokens follow ``weights`` over domains, languages and sources.

    ``domain`` is the SQL expression that gives a row's domain.
    The budget is ``share`` of all tokens (words between white space). Each
    leaf is read in epochs of its own seeded order, at most ``max_epochs``
    times: whole epochs as long as its budget lasts, then the longest prefix
    of the next that the budget holds. Every picked row comes back with all
    its columns, and ``domain``, ``epoch`` (from 0) and ``n_tokens``; columns
    of those names are replaced. A missing language or source is a branch
    named ``unknown``. Rows that repeat are taken together or not at all. No
    rows give no rows.

    A leaf may hold any part of the data: it is cut into slices by hash,
    running totals go over slices, and rows are only ranked in the one slice
    in which the prefix ends.
    """
    branch = {level: F.coalesce(value, F.lit("unknown")).alias(f"_{level}")
              for level, value in zip(LEVELS, (F.expr(domain), F.col("lang"), F.col("source")))}
    keys = [f"_{level}" for level in LEVELS]
    n_tokens = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long")
    place = F.xxhash64(F.lit(seed), F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.col("_epoch"))
    sized = materialize(docs.select("doc_id", *branch.values(), n_tokens.alias("tokens")), "mix-sizes")

    leaves = sized.groupBy(*keys).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
    leaves = materialize(leaves, "mix-leaves").select(*(F.col(k).alias(k[1:]) for k in keys), "tokens", "rows")
    budget = F.lit((leaves.agg(F.sum("tokens")).first()[0] or 0) * share)
    plan = share_out(leaves.withColumn("room", F.col("tokens") * max_epochs), budget, weights)
    plan = materialize(plan.select(
        *(F.col(k[1:]).alias(k) for k in keys), F.expr("cast(given div nullif(tokens, 0) as int)").alias("_epoch"),
        (F.col("given") - F.expr("given div nullif(tokens, 0)") * F.col("tokens")).alias("rest"),
        F.ceil(F.col("rows") / SLICE_ROWS).alias("slices")).where("_epoch IS NOT NULL"), "mix-plan")

    placed = (sized.join(plan, keys).withColumn("place", place)
              .withColumn("slice", F.shiftrightunsigned("place", 32) * F.col("slices") / 2**32)
              .withColumn("slice", F.floor("slice")).withColumn("place", F.col("place").bitwiseAND(0xFFFFFFFF)))
    slices = placed.groupBy(*keys, "slice").agg(F.sum("tokens").alias("held"), F.first("rest").alias("rest"))
    upto = Window.partitionBy(*keys).orderBy("slice")
    slices = slices.withColumn("before", F.sum("held").over(upto) - F.col("held"))
    last = materialize(slices.where("before <= rest").groupBy(*keys).agg(
        F.max(F.struct("slice", "before")).alias("last")).select(*keys, "last.*"), "mix-slices")
    running = F.sum("tokens").over(Window.partitionBy(*keys).orderBy("place"))
    ends = (placed.join(last, [*keys, "slice"]).withColumn("total", F.col("before") + running)
            .where("total <= rest").groupBy(*keys).agg(F.max("place").alias("end_place")))
    cuts = materialize(plan.join(last.withColumnRenamed("slice", "end_slice").drop("before"), keys, "left")
                       .join(ends, keys, "left"), "mix-cuts")

    # Input columns travel in one struct, so that none can clash with those used here.
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("domain", "epoch", "n_tokens")]
    rows = docs.select(F.struct(*kept).alias("row"), "doc_id", *branch.values(), n_tokens.alias("tokens"))
    rows = (rows.join(cuts, keys).withColumn("_place", place)
            .withColumn("_slice", F.floor(F.shiftrightunsigned("_place", 32) * F.col("slices") / 2**32)))
    in_rest = (F.col("_slice") < F.col("end_slice")) | (
        (F.col("_slice") == F.col("end_slice")) & (F.col("_place").bitwiseAND(0xFFFFFFFF) <= F.col("end_place")))
    epochs = F.col("_epoch") + F.when(in_rest, 1).otherwise(0)
    return (rows.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0), epochs - 1)))
            .select("row.*", F.col("_domain").alias("domain"), "epoch", F.col("tokens").alias("n_tokens")))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a mix of half of all tokens: ids, branches, epochs and token counts."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs, WEIGHTS, DOMAIN).select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")
