"""Exports and their read-back: RSS feeds of crawled pages, sentence XML,
nested article records and the JSON article stream.

Each round-trip job writes with the library's writer, reads the files back
with its reader, and returns the rows read, so a reader can compare them
with the rows built before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.text import fold_whitespace
from newsdesk.plans.articles import LEAD, sentences_of
from newsdesk.session import run_folder
from newsdesk.sources.articles import ARTICLE
from newsdesk.sources.tables import read_table
from newsdesk.sources.xml_feeds import read_feeds, read_sentence_xml, write_feeds, write_sentence_xml

TITLE = r"(?is)<title[^>]*>(.*?)</title>"


def feed_items_from_pages(pages: DataFrame) -> DataFrame:
    """Feed items of crawled pages: one channel per host, the page title as item title."""
    host = F.lower(F.try_parse_url(F.col("url"), F.lit("HOST")))
    title = F.when(F.col("html").rlike(TITLE), fold_whitespace(F.regexp_extract("html", TITLE, 1)))
    return pages.select(host.alias("channel"), F.col("page_id").cast("string").alias("guid"),
                        title.alias("title"), F.col("url").alias("link"),
                        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("author"),
                        F.lit(None).cast("string").alias("pub_date"))


def sentence_elements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lead sentences as ``(id, date, source, text, parse)`` rows for XML export."""
    lead = sentences_of(spark, tables_dir, LEAD)
    return lead.select(F.concat_ws("-", "doc_id", F.col("sent_pos").cast("string")).alias("id"),
                       F.date_format("story_date", "yyyyMMdd").alias("date"),
                       F.substring_index("doc_id", "_", 1).alias("source"),
                       F.col("sentence").alias("text"), F.col("parse_sentence").alias("parse"))


def article_json_lines(articles: DataFrame) -> DataFrame:
    """``(batch, value)``: each article row as one JSON text line, replays included."""
    doc = F.struct(*[F.col(f.name) for f in ARTICLE.fields])
    return articles.select("batch", F.to_json(doc).alias("value"))


def parse_article_lines(lines: DataFrame) -> DataFrame:
    """The inverse of :func:`article_json_lines`."""
    return lines.select(F.from_json("value", ARTICLE).alias("a")).select("a.*")


# ---------------------------------------------------------------- jobs


def rss_feed_round_trip_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    items = feed_items_from_pages(read_table(spark, tables_dir, "pages"))
    path = output_dir or run_folder(spark, "rss")
    write_feeds(items, path)
    return read_feeds(spark, path).select("channel", "guid", "title", "link", "description", "author", "pub_date")


def sentences_xml_round_trip_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    path = output_dir or run_folder(spark, "sentences-xml")
    write_sentence_xml(sentence_elements(spark, tables_dir), path)
    return read_sentence_xml(spark, path)
