"""Movie ratings and numeric models: parsing, summaries, seeded splits,
k-means, decision trees and naive Bayes.

Model fitting uses Spark ML estimators; everything around them (parsing,
splits, joins and metrics) stays in DataFrame expressions. Splits are
derived from a hash of each row's content and the seed rather than from a
random stream, so a recomputed partition after an executor loss, or a
different partitioning, gives the same assignment.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.operators.relational import first_n_per_group
from newsdesk.sources.delimited import parse_rating_lines, regex_rating_records
from newsdesk.sources.tables import read_table, spread

BUCKETS = 1_000_000


def hash_fraction(seed: int, *cols: Column | str) -> Column:
    """A number in [0, 1) derived from ``cols`` and ``seed`` only."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(BUCKETS)) / F.lit(float(BUCKETS))


def split_train_test(df: DataFrame, weights: tuple[float, float] = (0.6, 0.4), seed: int = 11,
                     key: list[str] | None = None, side_col: str = "side") -> DataFrame:
    """Label each row ``train`` or ``test`` by a seeded hash of ``key`` (default: all columns)."""
    share = weights[0] / (weights[0] + weights[1])
    frac = hash_fraction(seed, *(key or df.columns))
    return df.withColumn(side_col, F.when(frac < share, F.lit("train")).otherwise(F.lit("test")))


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count and mean rating per movie, joined to its title and genres.

    Ratings are reduced to one row per item before the join, so a hot item
    is a single row by the time it meets the catalogue.
    """
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_ratings"),
                                              F.avg("rating").alias("avg_rating"))
    return (movies.select("item_id", "title", "genres").join(per_item, "item_id", "inner")
            .select("item_id", "title", "genres", "n_ratings", "avg_rating"))


NO_GENRES = "(no genres listed)"


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per (movie, genre); the bar-separated list is split, the no-genre marker dropped."""
    return (movies.select("item_id", "title", F.explode(F.split("genres", r"\|", -1)).alias("genre"))
            .where(F.col("genre") != NO_GENRES))


def genre_first_titles(movies: DataFrame, n: int = 5) -> DataFrame:
    """Per genre: the number of movies and the ``n`` movies with the smallest ids.

    Only ``n`` rows per genre are collected; the count is a separate
    aggregate, so a large genre never becomes one large array.
    """
    pairs = movie_genres(movies)
    counts = pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    firsts = (first_n_per_group(pairs, ["genre"], [F.asc("item_id")], n)
              .groupBy("genre")
              .agg(F.sort_array(F.collect_list(F.struct("item_id", "title"))).alias("members")))
    return counts.join(firsts, "genre").select("genre", "n_movies", "members")


# ---------------------------------------------------------------- models


def labelled_points(embeddings: DataFrame, shift_to_nonnegative: bool = False) -> DataFrame:
    """``(vec_id, label, features)`` from the embedding table; the id is never a feature.

    Rows without a label, or whose feature row is missing, has another
    length than most rows, or holds a null or NaN, cannot be used and are
    left out. With ``shift_to_nonnegative`` each feature is shifted by its minimum over
    all usable feature rows, those without a label included, as multinomial naive Bayes needs non-negative values. The
    minima are one aggregate row, small whatever the number of rows.
    """
    values = F.transform("embedding", lambda x: x.cast("double"))
    typed = embeddings.select("vec_id", F.col("label").cast("double").alias("label"), values.alias("values"))
    common = (typed.where(F.col("values").isNotNull()).groupBy(F.size("values").alias("n"))
              .agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc("n")).first())
    width = common["n"] if common else 0
    complete = F.forall("values", lambda v: v.isNotNull() & ~F.isnan(v))
    base = typed.where(F.col("values").isNotNull() & (F.size("values") == width) & complete)
    if shift_to_nonnegative:
        mins = base.agg(*[F.min(F.get("values", i)).alias(f"m{i}") for i in range(width)]).first()
        floor = F.array(*[F.lit(float(mins[f"m{i}"])) for i in range(width)])
        base = base.withColumn("values", F.zip_with("values", floor, lambda v, m: v - m))
    return base.where("label IS NOT NULL").select("vec_id", "label", array_to_vector("values").alias("features"))


def _accuracy(predictions: DataFrame) -> DataFrame:
    return predictions.agg(
        (100.0 * F.avg((F.col("label") == F.col("prediction")).cast("double"))).alias("accuracy_pct"),
        F.count(F.lit(1)).alias("n_test"))


def decision_tree_evaluation(points: DataFrame, seed: int = 11) -> DataFrame:
    """Gini tree of depth 5 with 100 bins, trained on 60% and scored on 40%."""
    sides = split_train_test(points, seed=seed, key=["vec_id"])
    train, test = sides.where("side = 'train'"), sides.where("side = 'test'")
    tree = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=100, seed=seed)
    return _accuracy(tree.fit(train).transform(test))


def naive_bayes_evaluation(points: DataFrame, seed: int = 11, smoothing: float = 1.0) -> DataFrame:
    """Multinomial naive Bayes with additive smoothing, trained on 60% and scored on 40%."""
    sides = split_train_test(points, seed=seed, key=["vec_id"])
    train, test = sides.where("side = 'train'"), sides.where("side = 'test'")
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(train)
    return _accuracy(model.transform(test))


def feature_rows(item_features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items whose feature length is the most common one, and the rejected rest.

    The common length is a single number computed by an aggregate over the
    lengths (ties to the shorter length).
    """
    sized = item_features.withColumn("n_features", F.size("features"))
    common = (sized.groupBy("n_features").agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.desc("_n"), F.asc("n_features")).first())
    width = common["n_features"] if common else 0
    good = sized.where(F.col("n_features") == width).select("item_id", "features")
    bad = (sized.where(F.col("n_features") != width)
           .select("item_id", "n_features",
                   F.lit(f"feature length differs from the common length {width}").alias("reject_reason")))
    return good, bad


def cluster_items(items: DataFrame, k: int = 10, max_iter: int = 10, seed: int = 1) -> tuple[DataFrame, KMeansModel]:
    """Fit k-means on the feature rows and assign every item to a cluster."""
    vectors = items.select("item_id", array_to_vector("features").alias("vector"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vector", predictionCol="cluster").fit(vectors)
    assigned = model.transform(vectors).select("item_id", F.col("cluster").cast("int").alias("cluster"))
    return assigned, model


def cluster_samples(assigned: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` members with the smallest ids of each cluster, with title and genres."""
    joined = assigned.join(movies.select("item_id", "title", "genres"), "item_id", "inner")
    return first_n_per_group(joined, ["cluster"], [F.asc("item_id")], n).select(
        "cluster", "item_id", "title", "genres")


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "rating_lines"))


def _ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = parse_rating_lines(_lines(spark, tables_dir))
    return good


def parse_rating_lines_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    good, bad = parse_rating_lines(_lines(spark, tables_dir))
    if output_dir:
        good.write.mode("overwrite").parquet(f"{output_dir}/ratings")
        bad.write.mode("overwrite").parquet(f"{output_dir}/rejected_lines")
    return good


def regex_rating_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regex_rating_records(_lines(spark, tables_dir))


def movie_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_summary(_ratings(spark, tables_dir), read_table(spark, tables_dir, "movies"))


def genre_first_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_first_titles(read_table(spark, tables_dir, "movies"))


def split_train_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_train_test(_ratings(spark, tables_dir))


def decision_tree_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decision_tree_evaluation(labelled_points(read_table(spark, tables_dir, "embeddings")))


def naive_bayes_evaluation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    points = labelled_points(read_table(spark, tables_dir, "embeddings"), shift_to_nonnegative=True)
    return naive_bayes_evaluation(points)


def cluster_items_kmeans_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    good, bad = feature_rows(read_table(spark, tables_dir, "item_features"))
    assigned, model = cluster_items(good)
    if output_dir:
        model.write().overwrite().save(f"{output_dir}/kmeans_model")
        bad.write.mode("overwrite").parquet(f"{output_dir}/rejected_features")
    return assigned


def cluster_samples_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = feature_rows(read_table(spark, tables_dir, "item_features"))
    assigned, _ = cluster_items(good)
    return cluster_samples(assigned, read_table(spark, tables_dir, "movies"))
