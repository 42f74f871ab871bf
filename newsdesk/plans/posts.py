"""Short posts: original posts, tracked posts and cleaned text.

A post's payload is JSON text. Unreadable payloads are set aside; a payload
with a ``retweeted_status`` key is a repost even when the value is null,
and reposts are dropped; replayed rows count once per ``post_id``. JSON is
read with Spark's own JSON functions, so no row leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdesk.functions.text import ascii_only, fold_whitespace
from newsdesk.sources.tables import read_table, spread

TRACKED_TERMS = ["ceasefire", "election"]
FOLLOWED_USERS = [10000000000]

POST_TOKEN = r"[\p{L}\p{Nd}_#]+"
HASHTAG = r"#([\p{L}\p{Nd}_]+)"

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def check_payloads(posts: DataFrame) -> DataFrame:
    """Posts with ``_keys`` (top-level JSON keys, null when unreadable) and ``reject_reason``.

    The JSON reader stops after the first value and so misses text behind
    it; as the only element of a list, a payload has to be valid to its end.
    """
    listed = F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<struct<text:string>>",
                         {"allowSingleQuotes": "false"})
    whole = (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull()
    keys = F.when(whole, F.json_object_keys("payload"))
    return (posts.withColumn("_keys", keys)
            .withColumn("reject_reason", F.when(F.col("_keys").isNull(), F.lit("payload is not a JSON object"))))


def original_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Original posts ``(post_id, user_id, location, ts, text)`` and the quarantined rows."""
    checked = check_payloads(posts)
    bad = checked.where(F.col("reject_reason").isNotNull()).select("post_id", "payload", "reject_reason")
    good = (checked.where(F.col("reject_reason").isNull())
            .where(~F.array_contains("_keys", "retweeted_status"))
            .select("post_id", "user_id", "location", "ts", F.get_json_object("payload", "$.text").alias("text"))
            .dropDuplicates(["post_id"]))
    return good, bad


def post_tokens(text: Column | str) -> Column:
    """Lower-cased runs of letters, digits, ``_`` and ``#``, leading ``#`` removed."""
    t = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(F.lower(t), F.lit(POST_TOKEN), 0),
                       lambda w: F.regexp_replace(w, "^#+", ""))


def tracked_posts(originals: DataFrame, terms: Sequence[str] = TRACKED_TERMS,
                  user_ids: Sequence[int] = FOLLOWED_USERS) -> DataFrame:
    """Posts with a tracked term among their tokens, or by a followed author."""
    wanted = F.array(*[F.lit(t.lower()) for t in terms]) if terms else F.array().cast("array<string>")
    matched = F.coalesce(F.arrays_overlap(post_tokens("text"), wanted), F.lit(False))
    followed = F.col("user_id").isin(list(user_ids)) if user_ids else F.lit(False)
    return (originals.withColumn("matched", matched)
            .where(F.col("matched") | followed)
            .select("post_id", "user_id", "text", "matched"))


def clean_post_text(originals: DataFrame, strip_digits: bool = False) -> DataFrame:
    """Printable ASCII, single-spaced text of each post; null stays null."""
    return originals.select("post_id", fold_whitespace(ascii_only("text", strip_digits)).alias("clean_text"))


def trending_hashtags(originals: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` hashtags of each UTC day that rise most above their daily mean of the week before.

    Posts are counted per day and hashtag first, so the windows see one row
    for each, however popular a hashtag is. Differences are compared as
    whole numbers (seven times a day's posts less the week's), so ties are
    exact; they go to the smaller hashtag. A day without a rise has no rows.
    """
    day = F.floor(F.unix_micros("ts") / F.lit(DAY_MICROS)).cast("int")
    tags = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(HASHTAG), 1), F.lower))
    daily = (originals.select(day.alias("_day"), F.explode(tags).alias("hashtag"))
             .groupBy("_day", "hashtag").agg(F.count(F.lit(1)).alias("n_posts")))
    week_before = Window.partitionBy("hashtag").orderBy("_day").rangeBetween(-7, -1)
    compared = (daily.withColumn("_week", F.coalesce(F.sum("n_posts").over(week_before), F.lit(0)))
                .withColumn("_rise", 7 * F.col("n_posts") - F.col("_week")).where(F.col("_rise") > 0))
    by_rise = Window.partitionBy("_day").orderBy(F.desc("_rise"), "hashtag")
    return (compared.withColumn("rank", F.row_number().over(by_rise)).where(F.col("rank") <= k)
            .select(F.date_from_unix_date("_day").alias("day"), "rank", "hashtag", "n_posts",
                    (F.col("_week") / 7).alias("usual")))


# ---------------------------------------------------------------- jobs


def originals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    good, _ = original_posts(spread(read_table(spark, tables_dir, "posts")))
    return good


def original_posts_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    good, bad = original_posts(spread(read_table(spark, tables_dir, "posts")))
    if output_dir:
        good.write.mode("overwrite").parquet(f"{output_dir}/original_posts")
        bad.write.mode("overwrite").parquet(f"{output_dir}/rejected_payloads")
    return good


def tracked_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tracked_posts(originals_of(spark, tables_dir))


def clean_post_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_post_text(originals_of(spark, tables_dir))


def trending_hashtags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trending_hashtags(originals_of(spark, tables_dir))
