"""Episodes of hostility between pairs of actors, from coded events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.plans.events import code_events_job

PAIR = ("actor_a", "actor_b")
#: Codes of the hostile classes begin with 10 (demand) to 20 (mass violence).
HOSTILE = "^(1[0-9]|20)"


def conflict_episodes(story_events: DataFrame, max_gap: int = 30) -> DataFrame:
    """Runs of hostile events between two actors whose neighbouring dates lie at most ``max_gap`` days apart.

    ``story_events`` holds one row per story, date, source, target and code.
    Who acts doesn't matter: ``actor_a`` is the smaller code. Events are
    counted per day first, so the window over a pair sees one row per day
    however much was reported. A story has one date, so the stories of an
    episode are the sum over its days. Events without a date, source or
    target belong to no episode.
    """
    source, target = F.col("source"), F.col("target")
    days = (story_events
            .where(F.col("code").rlike(HOSTILE) & F.col("story_date").isNotNull() & source.isNotNull() & target.isNotNull())
            .groupBy(F.least(source, target).alias("actor_a"), F.greatest(source, target).alias("actor_b"), "story_date")
            .agg(F.count(F.lit(1)).alias("n_events"), F.countDistinct("doc_id").alias("n_stories")))
    by_date = Window.partitionBy(*PAIR).orderBy("story_date")
    gap = F.date_diff("story_date", F.lag("story_date").over(by_date))
    return (days.withColumn("starts", F.when(gap <= max_gap, 0).otherwise(1))
            .withColumn("episode", F.sum("starts").over(by_date))
            .groupBy(*PAIR, "episode")
            .agg(F.min("story_date").alias("first_date"), F.max("story_date").alias("last_date"),
                 F.sum("n_events").alias("n_events"), F.sum("n_stories").alias("n_stories"))
            .drop("episode"))


def conflict_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conflict_episodes(code_events_job(spark, tables_dir))
