"""Post streams: hourly counts of original posts and post sentiment.

Hourly counts are a stateful stream: replays are dropped by an exact
``dropDuplicates`` on ``post_id`` (its state holds every post id seen, so a
disk-backed state store suits large streams), and the per-hour counts are
kept as aggregation state and emitted in update mode. Late posts simply
update their own hour; no watermark closes an hour early.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.plans.articles import sentences_of, sentiment_label
from newsdesk.plans.posts import check_payloads, original_posts
from newsdesk.plans.text_models import train_sentiment_model
from newsdesk.session import run_folder
from newsdesk.streaming.runner import file_stream, read_epochs, run_batches, write_epoch

POST = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def post_stream(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, POST, glob=glob, max_files_per_trigger=max_files_per_trigger)


def clean_location(location) -> F.Column:
    """Trimmed location; empty text becomes null. Case and Unicode are kept."""
    trimmed = F.trim(F.col(location) if isinstance(location, str) else location)
    return F.when(trimmed != "", trimmed)


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Original posts per hour of writing and location, each post once."""
    checked = check_payloads(stream)
    originals = (checked.where(F.col("reject_reason").isNull())
                 .where(~F.array_contains("_keys", "retweeted_status"))
                 .select("post_id", "location", "ts")
                 .dropDuplicates(["post_id"]))
    return originals.groupBy(F.date_trunc("hour", "ts").alias("hour"),
                             clean_location("location").alias("location")).agg(F.count(F.lit(1)).alias("n_posts"))


def hourly_counts_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Emit changed ``(hour, location)`` counts per micro-batch into ``output``."""
    counts = hourly_counts(stream)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, epoch_id: write_epoch(df, output, epoch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every ``(hour, location)``."""
    rows = read_epochs(spark, output)
    if rows is None:
        raise FileNotFoundError(f"no counts under {output}")
    return (rows.groupBy("hour", "location").agg(F.max_by("n_posts", "epoch").alias("n_posts"))
            .select("hour", "location", F.col("n_posts").cast("bigint").alias("n_posts")))


SENTENCE_END = r"(?<=[.!?])\s+"


def post_sentiment(originals: DataFrame, model: PipelineModel) -> DataFrame:
    """Class and label of each post: the class of its longest sentence, the earliest on ties.

    Sentences end at ``.``, ``!`` or ``?`` followed by white space. Posts
    with empty or missing text get null class and label.
    """
    has_text = F.coalesce(F.trim("text") != "", F.lit(False))
    pieces = (originals.where(has_text)
              .select("post_id", F.posexplode(F.split("text", SENTENCE_END)).alias("pos", "sentence")))
    scored = model.transform(pieces)
    best = scored.groupBy("post_id").agg(
        F.max_by(F.col("prediction").cast("int"), F.struct(F.length("sentence"), F.negative("pos")))
        .alias("sentiment"))
    return (originals.join(best, "post_id", "left")
            .select("post_id", "location", "ts", "text", "sentiment", sentiment_label("sentiment").alias("label")))


def sentiment_stream(stream: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                     available_now: bool = True):
    """Label the original posts of each micro-batch; replays are removed by the reader."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        originals, _ = original_posts(batch)
        write_epoch(post_sentiment(originals, model), output, epoch_id)

    return run_batches(stream, handle, checkpoint, available_now)


def read_post_sentiment(spark: SparkSession, output: str) -> DataFrame:
    """One row per original post across epochs."""
    rows = read_epochs(spark, output)
    if rows is None:
        raise FileNotFoundError(f"no post labels under {output}")
    cols = ["location", "ts", "text", "sentiment", "label"]
    return (rows.groupBy("post_id").agg(F.min_by(F.struct(*cols), "epoch").alias("r"))
            .select("post_id", "r.*"))


# ---------------------------------------------------------------- jobs


def post_counts_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "hourly-counts")
    hourly_counts_stream(post_stream(spark, tables_dir, glob="posts.parquet"), f"{folder}/output",
                         f"{folder}/checkpoint").awaitTermination()
    return read_hourly_counts(spark, f"{folder}/output")


def stream_post_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "post-sentiment")
    model, _ = train_sentiment_model(sentences_of(spark, tables_dir, fields=["sentence", "sentiment"]))
    model.write().overwrite().save(f"{folder}/model")
    saved = PipelineModel.load(f"{folder}/model")
    sentiment_stream(post_stream(spark, tables_dir, glob="posts.parquet"), saved, f"{folder}/output",
                     f"{folder}/checkpoint").awaitTermination()
    return read_post_sentiment(spark, f"{folder}/output")
