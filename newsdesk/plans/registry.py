"""Actor profiles and the registry of newly found actors.

A name's profile is the document that holds the name most often as a whole
token (ties to the smaller ``doc_id``). Profiles are scored with the text
classifier as a 0 to 100 chance of describing an actor. The registry keeps
the first score of each name: new names are inserted when absent and never
updated; readers hide scores of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.operators.relational import broadcast_if_small
from newsdesk.plans.articles import sentences_of
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

NAMES_BROADCAST_ROWS = 1_000_000

REGISTRY = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("first_batch", T.StringType()),
    T.StructField("score", T.DoubleType()),
])


def best_profiles(documents: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """``(name, doc_id, hits)``: for every upper-cased token, the document holding it most often.

    With ``names`` only those tokens are counted; the others are dropped
    before anything is shuffled, as long as the names fit a broadcast.
    """
    tokens = documents.select("doc_id", F.explode(F.split(F.upper(F.trim("text")), r"\s+")).alias("name"))
    if names is not None:
        tokens = tokens.join(broadcast_if_small(names.select("name").distinct(), NAMES_BROADCAST_ROWS), "name", "left_semi")
    counts = tokens.where(F.col("name") != "").groupBy("name", "doc_id").agg(F.count(F.lit(1)).alias("hits"))
    best = counts.groupBy("name").agg(F.min_by(F.struct("doc_id", "hits"),
                                               F.struct(F.negative("hits"), F.col("doc_id"))).alias("b"))
    return best.select("name", "b.doc_id", "b.hits")


def attach_profiles(names: DataFrame, documents: DataFrame) -> DataFrame:
    """Each name with its best profile document and text; null when no document holds it.

    The best documents are chosen by their ids; only then are their texts looked up.
    """
    names = materialize(names, "profile-names")
    best = materialize(best_profiles(documents, names), "best-profiles")
    profiles = documents.select("doc_id", F.col("text").alias("summary")).join(
        broadcast_if_small(best, NAMES_BROADCAST_ROWS), "doc_id")
    return names.join(profiles, "name", "left").select("name", "doc_id", "hits", "summary")


def score_names(names: DataFrame, scores: DataFrame) -> DataFrame:
    """Names with their profile score; 0 for a name without a profile."""
    return names.join(scores, "name", "left").select("name", "first_batch",
                                                     F.coalesce("score", F.lit(0.0)).alias("score"))


def new_entries(registry: DataFrame | None, scored: DataFrame) -> DataFrame:
    """The rows of ``scored`` whose name is not yet in ``registry``."""
    if registry is None:
        return scored
    return scored.join(registry.select("name"), "name", "left_anti")


def register_new_actors(registry: DataFrame | None, scored: DataFrame) -> DataFrame:
    """The registry after inserting absent names; existing rows keep their first score."""
    fresh = new_entries(registry, scored).select("name", "first_batch", "score")
    return fresh if registry is None else registry.select("name", "first_batch", "score").unionByName(fresh)


def visible(registry: DataFrame) -> DataFrame:
    """What readers see: names with a score above 0."""
    return registry.where(F.col("score") > 0)


# ---------------------------------------------------------------- jobs
