"""Business ratings corrected for how harshly or generously each reviewer judges.

Stars are explained by an overall mean, an offset per reviewer and an offset
per business. A penalty on the offsets draws those with few reviews towards
zero, so three lucky reviews don't outrank three hundred good ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.session import materialize
from newsdesk.sources.tables import read_table


def _sum_over_pairs(pairs: DataFrame, per_user: DataFrame) -> DataFrame:
    """``(business_id, through)``: each user's ``offset``, summed over the reviews of a business."""
    return (pairs.join(per_user, "user_id").groupBy("business_id")
            .agg(F.sum(F.col("n") * F.col("offset")).alias("through")))


def _user_offsets(pairs: DataFrame, total: F.Column, penalty: float) -> DataFrame:
    """``(user_id, offset)``: the penalised mean of ``total`` over each user's reviews."""
    return pairs.groupBy("user_id").agg((F.sum(total) / (F.sum("n") + F.lit(penalty))).alias("offset"))


def fair_business_ratings(reviews: DataFrame, penalty: float = 10.0, tolerance: float = 5e-4) -> DataFrame:
    """``(business_id, n_rated, avg_stars, fair_stars)``, where ``fair_stars`` is the mean plus the business's offset.

    The offsets minimise the squared errors plus ``penalty`` times the
    squared offsets. User offsets follow from business offsets, which leaves
    one linear system over businesses; conjugate gradients solve it. Each
    step is two joins and two aggregations over the counts per user and
    business, and only sums reach the driver. Steps end once no
    offset can be off by more than ``tolerance`` stars: the system is
    diagonally dominant, so a residual over that dominance bounds the error.

    Replayed reviews count once, reviews without stars don't count, and
    without any review there are no rows.
    """
    rated = (reviews.where(F.col("stars").isNotNull()).dropDuplicates(["review_id"])
             .groupBy("user_id", "business_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars")))
    pairs = materialize(rated, "rating-pairs")
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        mean = 0.0
    above = F.col("stars") - F.col("n") * F.lit(mean)

    shrink = pairs.groupBy("user_id").agg((F.lit(penalty) / (F.sum("n") + F.lit(penalty))).alias("offset"))
    businesses = pairs.groupBy("business_id").agg(
        F.sum("n").alias("n_rated"), F.sum("stars").alias("stars"), F.sum(above).alias("above"))
    start = (businesses
             .join(_sum_over_pairs(pairs, _user_offsets(pairs, above, penalty)), "business_id")
             .join(_sum_over_pairs(pairs, shrink).withColumnRenamed("through", "slack"), "business_id")
             .select("business_id", "n_rated", "stars", (F.col("n_rated") + F.lit(penalty)).alias("diagonal"),
                     (F.col("slack") + F.lit(penalty)).alias("dominance"), F.lit(0.0).alias("solved"),
                     (F.col("above") - F.col("through")).alias("residual"))
             .withColumn("direction", F.col("residual") / F.col("diagonal")))
    state = materialize(start, "rating-offsets")
    residual, diagonal, direction = F.col("residual"), F.col("diagonal"), F.col("direction")
    size = F.sum(residual * residual / diagonal)
    error = F.max(F.abs(residual) / F.col("dominance"))
    old, worst = state.agg(size, error).first()
    while worst is not None and worst > tolerance:
        moved = pairs.join(state.select("business_id", "direction"), "business_id")
        through = _sum_over_pairs(pairs, _user_offsets(moved, F.col("n") * direction, penalty))
        applied = materialize(state.join(through, "business_id")
                              .withColumn("applied", diagonal * direction - F.col("through")).drop("through"), "rating-step")
        step = old / applied.agg(F.sum(direction * F.col("applied"))).first()[0]
        nearer = (applied.withColumn("solved", F.col("solved") + F.lit(step) * direction)
                  .withColumn("residual", residual - F.lit(step) * F.col("applied")).drop("applied"))
        new, worst = nearer.agg(size, error).first()
        state = nearer.withColumn("direction", residual / diagonal + F.lit(new / old) * direction)
        old = new
    return state.select("business_id", "n_rated", (F.col("stars") / F.col("n_rated")).alias("avg_stars"),
                        (F.lit(mean) + F.col("solved")).alias("fair_stars"))


def fair_business_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fair_business_ratings(read_table(spark, tables_dir, "reviews"))
