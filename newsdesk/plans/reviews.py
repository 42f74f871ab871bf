"""Review analytics over ``businesses`` and ``reviews``.

``businesses`` rows may repeat, and an id may be re-listed with other
categories; ``reviews`` rows may be replays, and one business can hold a
large share of all reviews. The plans therefore aggregate reviews per
business before any join (one row per key leaves the map side, whatever
the skew) and only then attach business details.

Each ``*_job(spark, tables_dir, output_dir=None)`` reads the tables from a
folder, returns the result and, when ``output_dir`` is given, also writes it
as text part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.text import unwrap_list
from newsdesk.operators.relational import (
    cogroup,
    contains_text,
    join_first_match,
    sum_count_by_key,
    top_k,
)
from newsdesk.sources.delimited import write_key_value_text, write_lines
from newsdesk.sources.tables import read_table


def business_average_stars(reviews: DataFrame) -> DataFrame:
    """Review count, rated count and mean stars of every reviewed business."""
    return reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("avg_stars"),
    )


def top_rated_businesses(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with the highest mean stars, ties by id ascending."""
    means = (reviews.groupBy("business_id").agg(F.avg("stars").alias("avg_stars"))
             .where(F.col("avg_stars").isNotNull()))
    ranked = top_k(means, [F.desc("avg_stars"), F.asc("business_id")], k, rank_col="rank")
    return ranked.select("rank", "business_id", "avg_stars")


def top_rated_with_details(reviews: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` of :func:`top_rated_businesses`, then their details.

    The limit comes first, so a winner without a business row is dropped
    and fewer than ``k`` rows may remain. Among several rows of one id the
    first by address, then categories, is kept. The winners are at most
    ``k`` rows, so they are broadcast to filter ``businesses`` in place.
    """
    top = top_rated_businesses(reviews, k)
    candidates = businesses.join(F.broadcast(top.select("business_id")), "business_id", "left_semi")
    details = join_first_match(top, candidates.select("business_id", "full_address", "categories"),
                               "business_id", ["full_address", "categories"])
    return details.select("business_id", "full_address", "categories", "avg_stars")


def business_categories(businesses: DataFrame) -> DataFrame:
    """One row per distinct ``(business_id, category)``."""
    return (businesses
            .select("business_id", F.explode(unwrap_list("categories")).alias("category"))
            .distinct())


def categories_in_place(businesses: DataFrame, place: str = "Palo Alto") -> DataFrame:
    """Distinct categories of businesses whose address contains ``place``."""
    return (businesses.where(contains_text("full_address", place))
            .select(F.explode(unwrap_list("categories")).alias("category"))
            .distinct())


def in_place_ids(businesses: DataFrame, place: str) -> DataFrame:
    """Distinct ids with at least one address containing ``place``."""
    return businesses.where(contains_text("full_address", place)).select("business_id").distinct()


def ratings_in_place(reviews: DataFrame, businesses: DataFrame, place: str = "Stanford") -> DataFrame:
    """User and stars of every review of a business located in ``place``.

    A semi join: repeated business rows do not multiply reviews. The review
    side may hold hot keys; adaptive execution splits skewed partitions of
    a semi join.
    """
    return (reviews.join(in_place_ids(businesses, place), "business_id", "left_semi")
            .select("user_id", "stars"))


def _top_rated_groups(reviews: DataFrame, qualifying: DataFrame, k: int) -> DataFrame:
    """Top ``k`` ``(business_id, full_address, categories)`` groups by mean stars.

    Joining every qualifying business row to its reviews and averaging per
    group gives the same mean as averaging reviews per id first: repeating
    a business row repeats all of its reviews equally. So reviews are
    reduced to one ``(sum, count)`` row per id before the join.
    """
    sums = sum_count_by_key(reviews.select("business_id", "stars"), ["business_id"], "stars")
    groups = qualifying.select("business_id", "full_address", "categories").distinct()
    joined = (groups.join(sums, "business_id", "inner")
              .where(F.col("stars_n") > 0)
              .withColumn("avg_stars", F.col("stars_sum") / F.col("stars_n")))
    order = [F.desc("avg_stars"), F.asc_nulls_first("business_id"),
             F.asc_nulls_first("full_address"), F.asc_nulls_first("categories")]
    return top_k(joined, order, k).select("business_id", "full_address", "categories", "avg_stars")


def top_rated_in_place(reviews: DataFrame, businesses: DataFrame, pattern: str = "Palo Alto, CA",
                       k: int = 10) -> DataFrame:
    """Top ``k`` business groups whose address contains ``pattern``; limit after the join."""
    return _top_rated_groups(reviews, businesses.where(contains_text("full_address", pattern)), k)


def top_rated_outside_place(reviews: DataFrame, businesses: DataFrame, include: str = ", CA",
                            exclude: str = "Palo Alto, CA", k: int = 10) -> DataFrame:
    """As :func:`top_rated_in_place` for addresses with ``include`` but not ``exclude``."""
    qualifying = businesses.where(contains_text("full_address", include)
                                  & ~contains_text("full_address", exclude))
    return _top_rated_groups(reviews, qualifying, k)


def business_review_groups(reviews: DataFrame, businesses: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest business ids of either table with both bags of rows.

    The ``n`` smallest of the union are among each side's own ``n`` smallest,
    so each side contributes a distributed top-n of its distinct ids and
    only those few ids are merged. The keys are chosen before anything is
    collected, so only the rows of ``n`` keys are gathered into arrays.
    """
    order = [F.asc("business_id")]
    candidates = (top_k(reviews.select("business_id").distinct(), order, n)
                  .unionByName(top_k(businesses.select("business_id").distinct(), order, n)))
    keys = top_k(candidates.distinct(), order, n)
    return cogroup(reviews.select("review_id", "user_id", "business_id", "stars"),
                   businesses.select("business_id", "full_address", "categories"),
                   "business_id", keys, "reviews", "businesses")


def sample_ratings_in_place(reviews: DataFrame, businesses: DataFrame, pattern: str = "Stanford, CA",
                            n: int = 10) -> DataFrame:
    """The first ``n`` ``(user_id, stars)`` rows of the inner join, by user then stars.

    Each review appears once per qualifying business row of its id. Rather
    than joining reviews to repeated rows (and multiplying a hot key), the
    business side is reduced to one row per id with its repeat count, and
    the copies are expanded on the review side before the top-n.
    """
    repeats = (businesses.where(contains_text("full_address", pattern))
               .groupBy("business_id").agg(F.count(F.lit(1)).alias("_copies")))
    joined = reviews.select("business_id", "user_id", "stars").join(repeats, "business_id", "inner")
    expanded = joined.select("user_id", "stars", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
    return top_k(expanded, [F.asc_nulls_first("user_id"), F.asc_nulls_first("stars")], n).select("user_id", "stars")


def category_average_stars(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Mean stars and review count per category.

    Reviews are first reduced to ``(sum, count)`` per business; the join then
    runs between two tables of one row per business (or business and
    category), and the per-category totals add those partial sums.
    """
    sums = sum_count_by_key(reviews.select("business_id", "stars"), ["business_id"], "stars")
    pairs = business_categories(businesses)
    return (pairs.join(sums, "business_id", "inner")
            .groupBy("category")
            .agg(F.sum("stars_n").alias("n_reviews"), F.sum("stars_sum").alias("_sum"))
            .where(F.col("n_reviews") > 0)
            .select("category", F.col("n_reviews").cast("bigint").alias("n_reviews"),
                    (F.col("_sum") / F.col("n_reviews")).alias("avg_stars")))


def approx_reviewers_per_business(reviews: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog++ sketches).

    Each task merges fixed-size sketches per business, so memory per key is
    bounded however many reviews or reviewers a business has. At ``rsd=0.02``
    the standard error is about 2%, and small counts are nearly exact.
    """
    return reviews.groupBy("business_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("n_reviewers"))


# ---------------------------------------------------------------- jobs


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "reviews"), read_table(spark, tables_dir, "businesses")


def top_rated_businesses_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    reviews, _ = _tables(spark, tables_dir)
    result = top_rated_businesses(reviews)
    if output_dir:
        write_key_value_text(result.coalesce(1), output_dir, "business_id", ["avg_stars"])
    return result


def top_rated_with_details_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    result = top_rated_with_details(reviews, businesses)
    if output_dir:
        write_key_value_text(result.coalesce(1), output_dir, "business_id",
                             ["full_address", "categories", "avg_stars"])
    return result


def categories_in_place_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    _, businesses = _tables(spark, tables_dir)
    result = categories_in_place(businesses)
    if output_dir:
        write_lines(result, output_dir, "category")
    return result


def ratings_in_place_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    result = ratings_in_place(reviews, businesses)
    if output_dir:
        write_key_value_text(result, output_dir, "user_id", ["stars"])
    return result


def top_rated_in_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    return top_rated_in_place(reviews, businesses)


def top_rated_outside_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    return top_rated_outside_place(reviews, businesses)


def business_review_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    return business_review_groups(reviews, businesses)


def sample_ratings_in_place_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    return sample_ratings_in_place(reviews, businesses)


def business_average_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, _ = _tables(spark, tables_dir)
    return business_average_stars(reviews)


def business_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, businesses = _tables(spark, tables_dir)
    return business_categories(businesses)


def category_average_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, businesses = _tables(spark, tables_dir)
    return category_average_stars(reviews, businesses)


def approx_reviewers_per_business_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews, _ = _tables(spark, tables_dir)
    return approx_reviewers_per_business(reviews)
