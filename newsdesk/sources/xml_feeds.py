"""XML documents: RSS 2.0 feeds and ``Sentence`` element files.

Both directions use Spark's built-in XML support (``to_xml`` and the
``xml`` data source), so markup characters are escaped on write and
restored on read, and no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_FIELDS = ["guid", "title", "link", "description", "author", "pub_date"]

RSS_ITEM = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("pubDate", T.StringType()),
])

RSS_CHANNEL = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("item", T.ArrayType(RSS_ITEM)),
])

RSS_DOCUMENT = T.StructType([
    T.StructField("_version", T.StringType()),
    T.StructField("channel", RSS_CHANNEL),
])


def feed_documents(items: DataFrame) -> DataFrame:
    """One RSS 2.0 document per channel, items ordered by ``guid``.

    ``items`` has ``channel`` plus the item fields. A field that is null is
    left out of its item, so a reader never takes it from another item.
    """
    item = F.struct(F.col("guid").alias("_guid"), F.col("title"), F.col("link"), F.col("description"),
                    F.col("author"), F.col("guid"), F.col("pub_date").alias("pubDate"))
    per_channel = items.groupBy("channel").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    ordered = F.transform("_items", lambda i: i.dropFields("_guid"))
    doc = F.struct(F.lit("2.0").alias("_version"),
                   F.struct(F.col("channel").alias("title"), ordered.alias("item")).alias("channel"))
    return per_channel.select("channel", F.to_xml(doc, {"rowTag": "rss"}).alias("xml"))


def write_feeds(items: DataFrame, path: str) -> None:
    """Write each channel's document into its own folder under ``path``."""
    docs = feed_documents(items)
    docs.repartition("channel").write.mode("overwrite").partitionBy("channel").text(path)


def read_feeds(spark: SparkSession, path: str) -> DataFrame:
    """Item rows of every RSS document under ``path``, with their channel's title.

    Both ``pubDate`` and ``pubdate`` are read; a missing field is null.
    """
    docs = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    same_tag = F.regexp_replace("value", r"<(/?)pubdate>", "<$1pubDate>")
    parsed = docs.select(F.from_xml(same_tag, RSS_DOCUMENT, {"ignoreSurroundingSpaces": "false"}).alias("d"))
    return (parsed.select(F.col("d.channel.title").alias("channel"), F.explode("d.channel.item").alias("i"))
            .select("channel", "i.guid", "i.title", "i.link", "i.description", "i.author",
                    F.col("i.pubDate").alias("pub_date")))


SENTENCE_ELEMENT = T.StructType([
    T.StructField("_date", T.StringType()),
    T.StructField("_id", T.StringType()),
    T.StructField("_source", T.StringType()),
    T.StructField("_sentence", T.StringType()),
    T.StructField("Text", T.StringType()),
    T.StructField("Parse", T.StringType()),
])


#: Characters that XML 1.0 has no way to write.
NOT_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def write_story_xml(stories: DataFrame, path: str) -> None:
    """Write ``(id, date, source, text)`` rows as ``Sentence`` elements that hold whole stories.

    A null field is left out of its element.
    """
    def clean(name: str) -> Column:
        return F.regexp_replace(F.col(name).cast("string"), NOT_XML, "")

    (stories.select(clean("date").alias("_date"), clean("id").alias("_id"), clean("source").alias("_source"),
                    F.lit("False").alias("_sentence"), clean("text").alias("Text"))
     .write.format("xml").option("rootTag", "Sentences").option("rowTag", "Sentence").save(path))


def write_sentence_xml(rows: DataFrame, path: str) -> None:
    """Write ``(id, date, source, text, parse)`` rows as ``Sentence`` elements inside ``Sentences``."""
    (rows.select(F.col("date").alias("_date"), F.col("id").alias("_id"), F.col("source").alias("_source"),
                 F.lit("True").alias("_sentence"), F.col("text").alias("Text"), F.col("parse").alias("Parse"))
     .write.mode("overwrite").format("xml").option("rootTag", "Sentences").option("rowTag", "Sentence")
     .save(path))


def read_sentence_xml(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``Sentence`` element: ``(id, date, source, text, parse)``."""
    return (spark.read.format("xml").option("rowTag", "Sentence").option("ignoreSurroundingSpaces", "false")
            .schema(SENTENCE_ELEMENT).load(path)
            .select(F.col("_id").alias("id"), F.col("_date").alias("date"), F.col("_source").alias("source"),
                    F.col("Text").alias("text"), F.col("Parse").alias("parse")))
