"""Scraped story records: sentence segmentation and pairing with parses.

Text is cut at ``.``, ``?`` or ``!`` followed by white space and then a
capital letter or a quote, except after a single initial or a listed
abbreviation. Pieces stay together while a bracket or a quote is open, but
one that does not close within the length of a sentence holds nothing
together. Sentences outside the length limits are dropped. Everything happens
inside the document's own row, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.parse_trees import let
from newsdesk.functions.text import fold_whitespace
from newsdesk.session import run_folder
from newsdesk.sources.tables import read_table, spread
from newsdesk.sources.xml_feeds import read_sentence_xml, write_story_xml

MIN_LEN = 100
MAX_LEN = 512


BOUNDARY = r"(?<=[.?!])(?<!\b\p{Lu}\.)\s+(?=[\p{Lu}\"'“‘])"


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def segment(text: Column | str, abbreviations: Column, min_len: int = MIN_LEN, max_len: int = MAX_LEN) -> Column:
    """``array<string>`` of the sentences of ``text`` with ``min_len < length < max_len``.

    ``abbreviations`` is an array of lower-case words with their full stops.
    """
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.filter(F.split(F.trim(t), BOUNDARY, -1), lambda p: p != "")
    info = F.transform(pieces, lambda p: F.struct(
        p.alias("text"),
        F.array_contains(abbreviations, F.lower(F.regexp_extract(p, r"[^\s(\[\"]+\z", 0))).alias("goes_on"),
        (_count(p, "(") - _count(p, ")") + _count(p, "[") - _count(p, "]")).alias("brackets"),
        _count(p, '"').alias("quotes")))
    none = F.array().cast("array<string>")
    start = F.struct(none.alias("done"), none.alias("parts"), F.lit(False).alias("goes_on"),
                     F.lit(0).alias("brackets"), F.lit(0).alias("quotes"))

    def step(acc: Column, x: Column) -> Column:
        n = F.size(acc["parts"])
        grown = F.when(acc["goes_on"], F.concat(
            F.slice(acc["parts"], F.lit(1), n - 1),
            F.array(F.concat_ws(" ", F.try_element_at(acc["parts"], F.lit(-1)), x["text"])))).otherwise(
            F.concat(acc["parts"], F.array(x["text"])))
        return let(F.struct(grown.alias("parts"), (acc["brackets"] + x["brackets"]).alias("brackets"),
                            (acc["quotes"] + x["quotes"]).alias("quotes")), lambda now: _close(acc, x, now))

    def _close(acc: Column, x: Column, now: Column) -> Column:
        whole = F.array_join(now["parts"], " ")
        closed = (now["brackets"] <= 0) & (F.pmod(now["quotes"], F.lit(2)) == 0)
        ends = ~x["goes_on"] & (closed | (F.length(whole) >= max_len))
        found = F.when(closed, F.array(whole)).otherwise(now["parts"])
        return F.struct(F.when(ends, F.concat(acc["done"], found)).otherwise(acc["done"]).alias("done"),
                        F.when(ends, none).otherwise(now["parts"]).alias("parts"), x["goes_on"].alias("goes_on"),
                        F.when(ends, F.lit(0)).otherwise(now["brackets"]).alias("brackets"),
                        F.when(ends, F.lit(0)).otherwise(now["quotes"]).alias("quotes"))

    sentences = F.aggregate(info, start, step, lambda acc: F.concat(acc["done"], acc["parts"]))
    return F.filter(sentences, lambda s: (F.length(s) > min_len) & (F.length(s) < max_len))


def _segmented(docs: DataFrame, abbreviations: DataFrame, min_len: int, max_len: int) -> DataFrame:
    listed = abbreviations.agg(F.collect_set(F.lower("abbreviation"))).scalar()
    return (docs.withColumn("_abbreviations", listed)
            .withColumn("_sentences", segment("text", F.col("_abbreviations"), min_len, max_len)))


def segment_sentences(docs: DataFrame, abbreviations: DataFrame, min_len: int = MIN_LEN,
                      max_len: int = MAX_LEN) -> DataFrame:
    """``(doc_id, sent_pos, sentence)`` for every kept sentence of every document."""
    return (_segmented(docs, abbreviations, min_len, max_len)
            .select("doc_id", F.posexplode("_sentences").alias("p", "sentence"))
            .select("doc_id", (F.col("p") + 1).cast("int").alias("sent_pos"), "sentence"))


def ingest_story_records(records: DataFrame, abbreviations: DataFrame, min_len: int = MIN_LEN,
                         max_len: int = MAX_LEN) -> DataFrame:
    """Story records to sentences, each kept one paired by position with its parse when the record has one.

    ``records`` has ``doc_id``, ``text``, ``source`` and optionally
    ``parsed_sents`` (one parse per sentence, in order).
    """
    parses = F.col("parsed_sents") if "parsed_sents" in records.columns else F.lit(None).cast("array<string>")
    return (_segmented(records, abbreviations, min_len, max_len)
            .select("doc_id", "source", parses.alias("_parses"), F.posexplode("_sentences").alias("p", "sentence"))
            .select("doc_id", "source", (F.col("p") + 1).cast("int").alias("sent_pos"), "sentence",
                    F.try_element_at("_parses", F.col("p") + 1).alias("parse")))


def ingest_story_xml(stories: DataFrame, abbreviations: DataFrame, min_len: int = MIN_LEN,
                     max_len: int = MAX_LEN) -> DataFrame:
    """``(story_id, sent_pos, date, source, sentence)`` from ``(id, date, source, text)`` elements of news files.

    Elements with whole stories are cut into sentences. Line breaks come from
    the file's layout, so each run of white space counts as one space.
    """
    flat = stories.withColumn("text", fold_whitespace("text"))
    return (_segmented(flat, abbreviations, min_len, max_len)
            .select(F.col("id").alias("story_id"), "date", "source", F.posexplode("_sentences").alias("p", "sentence"))
            .select("story_id", (F.col("p") + 1).cast("int").alias("sent_pos"), "date", "source", "sentence"))


# ---------------------------------------------------------------- jobs


def ingest_story_xml_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export ``documents`` as story files, and read their sentences back from them."""
    folder = run_folder(spark, "story-xml")
    docs = read_table(spark, tables_dir, "documents").where("text IS NOT NULL")
    write_story_xml(spread(docs.select(F.col("doc_id").alias("id"), F.lit("20240101").alias("date"), "source", "text")), folder)
    return ingest_story_xml(read_sentence_xml(spark, folder), read_table(spark, tables_dir, "abbreviations"))


def segment_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_sentences(spread(read_table(spark, tables_dir, "documents").select("doc_id", "text")),
                             read_table(spark, tables_dir, "abbreviations"))


def ingest_story_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = spread(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return ingest_story_records(docs, read_table(spark, tables_dir, "abbreviations"))
