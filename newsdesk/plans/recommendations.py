"""Movie recommendations by matrix factorisation, for users and movies with 64-bit ids."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.operators.numbering import number_ids
from newsdesk.plans.ratings import split_train_test
from newsdesk.session import materialize
from newsdesk.sources.delimited import parse_rating_lines
from newsdesk.sources.tables import read_table, spread

#: Movies that a task scores at once; more are scored in several parts.
MOVIES_AT_ONCE = 200_000
USERS_AT_ONCE = 64


def factoriser(rank: int, max_iter: int, reg: float, seed: int) -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
               coldStartStrategy="nan", seed=seed, nonnegative=False)


def numbered_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Ratings with 32-bit ``user`` and ``item`` numbers, and the tables that lead back to the ids."""
    users, items = number_ids(ratings, "user_id", "user"), number_ids(ratings, "item_id", "item")
    return materialize(ratings.join(users, "user_id").join(items, "item_id"), "numbered-ratings"), users, items


def als_rating_evaluation(ratings: DataFrame, rank: int = 5, max_iter: int = 10, reg: float = 0.01,
                          seed: int = 11) -> DataFrame:
    """Fit explicit ALS on the training side and score the held-out pairs.

    Test rows whose user or item never appears in training get a NaN
    prediction and are counted in ``n_test`` but not scored, so
    ``n_scored <= n_test``. The three figures come from one aggregate.
    """
    numbered, _, _ = numbered_ratings(split_train_test(ratings.select("user_id", "item_id", "rating", "ts"), seed=seed))
    model = factoriser(rank, max_iter, reg, seed).fit(numbered.where("side = 'train'"))
    known = ~F.isnan("prediction")
    return model.transform(numbered.where("side = 'test'")).agg(
        F.avg(F.when(known, F.pow(F.col("rating") - F.col("prediction"), 2))).alias("mse"),
        F.count(F.lit(1)).alias("n_test"),
        F.count(F.when(known, F.lit(1))).alias("n_scored"))


def best_unrated(users: DataFrame, movies: pd.DataFrame, k: int) -> DataFrame:
    """``(user_id, item_id, score)``: each user's ``k`` best of ``movies`` that aren't in their ``rated``.

    Equal scores go to the smaller id.
    """
    movies = movies.sort_values("item_id")
    table = users.sparkSession.sparkContext.broadcast(
        (movies["item_id"].to_numpy(np.int64), np.array(movies["features"].tolist(), np.float64).reshape(len(movies), -1)))

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, factors = table.value
        for batch in batches:
            for start in range(0, len(batch), USERS_AT_ONCE):
                run = batch.iloc[start:start + USERS_AT_ONCE]
                scores = np.array(run["features"].tolist(), np.float64) @ factors.T
                found = []
                for user_id, rated, row in zip(run["user_id"], run["rated"], scores):
                    at = np.searchsorted(ids, rated)
                    at = at[(at < len(ids)) & (ids[np.minimum(at, len(ids) - 1)] == rated)]
                    row[at] = -np.inf
                    n = min(k, len(ids) - len(np.unique(at)))
                    if n:
                        enough = np.flatnonzero(row >= np.partition(row, len(row) - n)[len(row) - n])
                        best = enough[np.argsort(-row[enough], kind="stable")[:n]]
                        found.append(pd.DataFrame({"user_id": user_id, "item_id": ids[best], "score": row[best]}))
                if found:
                    yield pd.concat(found)

    return users.mapInPandas(choose, "user_id long, item_id long, score double")


def recommend_movies(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = 5, max_iter: int = 10,
                     reg: float = 0.01, seed: int = 11) -> DataFrame:
    """Each user's ``k`` unrated movies with the highest predicted ratings: ``(user_id, rank, item_id, title, score)``.

    Candidates are the ``movies`` that somebody has rated. The factors of at
    most ``MOVIES_AT_ONCE`` movies are sent to the tasks at a time; each
    user's best of every such part are then ranked together.
    """
    numbered, users, items = numbered_ratings(ratings.select("user_id", "item_id", "rating"))
    if numbered.isEmpty():
        return ratings.sparkSession.createDataFrame([], "user_id long, rank int, item_id long, title string, score double")
    model = factoriser(rank, max_iter, reg, seed).fit(numbered)
    titles = movies.where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("title").alias("title"))
    rated = numbered.groupBy("user_id").agg(F.sort_array(F.collect_set("item_id")).alias("rated"))
    people = materialize(model.userFactors.withColumnRenamed("id", "user").join(users, "user").join(rated, "user_id")
                         .select("user_id", "features", "rated"), "user-factors")
    known = materialize(model.itemFactors.withColumnRenamed("id", "item").join(items, "item")
                        .join(titles.select("item_id"), "item_id").select("item_id", "item", "features"), "movie-factors")
    parts = max(1, ceil(known.count() / MOVIES_AT_ONCE))
    best = None
    for part in range(parts):
        some = known.where(F.pmod("item", F.lit(parts)) == part).select("item_id", "features").toPandas()
        found = best_unrated(people, some, k)
        best = found if best is None else best.unionAll(found)
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(titles, "item_id")
            .select("user_id", "rank", "item_id", "title", "score"))


# ---------------------------------------------------------------- jobs


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = parse_rating_lines(spread(read_table(spark, tables_dir, "rating_lines")))
    return good


def als_rating_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return als_rating_evaluation(_ratings(spark, tables_dir))


def recommend_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend_movies(_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))
