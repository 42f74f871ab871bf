"""Annotated news articles: schema, de-duplication, dating and flattening.

An article row holds a document and its array of parsed sentences. The
same document can arrive more than once, in one batch or in a later one;
the copy from the earliest batch is kept. Documents without a usable date
or without sentences are set aside with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsdesk.functions.dates import story_date

SENTENCE = T.StructType([
    T.StructField("sentence_id", T.StringType()),
    T.StructField("sentence", T.StringType()),
    T.StructField("parse_sentence", T.StringType()),
    T.StructField("ner", T.StringType()),
    T.StructField("sentiment", T.IntegerType()),
])

ARTICLE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("head_line", T.StringType()),
    T.StructField("date_line", T.StringType()),
    T.StructField("corref", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("sentences", T.ArrayType(SENTENCE)),
])

SENTENCE_COLUMNS = ["doc_id", "batch", "story_date", "sent_pos", "sentence_id", "sentence",
                    "parse_sentence", "ner", "sentiment"]


def first_copies(articles: DataFrame) -> DataFrame:
    """One row per ``doc_id``: the copy from the smallest batch name.

    A single aggregation keyed by ``doc_id``; replays in the same task are
    merged before the shuffle.
    """
    others = [c for c in articles.columns if c not in ("doc_id", "batch")]
    return (articles.groupBy("doc_id")
            .agg(F.min_by(F.struct("batch", *others), "batch").alias("d"))
            .select("doc_id", "d.*")
            .select(*articles.columns))


def dated_documents(articles: DataFrame) -> DataFrame:
    """First copies with ``story_date`` and ``reject_reason`` (null when accepted)."""
    docs = first_copies(articles).withColumn("story_date", story_date("date_line"))
    reason = (F.when(F.col("story_date").isNull(), F.lit("no usable date"))
              .when(F.col("sentences").isNull(), F.lit("no sentences array"))
              .when(F.size("sentences") == 0, F.lit("empty sentences array")))
    return docs.withColumn("reject_reason", reason)


def flatten_sentences(docs: DataFrame, fields: Sequence[str] = tuple(SENTENCE.names)) -> DataFrame:
    """One row per sentence of accepted documents with its ``fields``, ``sent_pos`` 1-based."""
    accepted = docs.where(F.col("reject_reason").isNull())
    return (accepted.select("doc_id", "batch", "story_date", F.posexplode("sentences").alias("pos", "s"))
            .select("doc_id", "batch", "story_date", (F.col("pos") + 1).cast("int").alias("sent_pos"),
                    *[F.col(f"s.{name}") for name in fields]))


def ingest_articles(articles: DataFrame, lead: int | None = None,
                    fields: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The flat dated sentence table and the rejected documents with a reason.

    Columns that neither needs, with ``lead`` all later sentences, and with
    ``fields`` all other fields of a sentence are left out before copies of
    a document are compared. The scan then doesn't read those fields at all.
    """
    sentences = F.col("sentences")
    if fields:
        sentences = F.arrays_zip(*[sentences[name].alias(name) for name in fields])
    if lead:
        sentences = F.slice(sentences, 1, lead)
    docs = dated_documents(articles.select("doc_id", "batch", "date_line", sentences.alias("sentences")))
    rejects = docs.where(F.col("reject_reason").isNotNull()).select(
        "doc_id", "batch", "date_line", "reject_reason")
    return flatten_sentences(docs, fields or SENTENCE.names), rejects


def read_articles_json(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Articles from JSON-lines files with the declared nested schema, and the unreadable lines.

    Lines that do not start with ``{`` are skipped (headers, blank lines);
    lines that do but do not parse into a document with a ``doc_id`` are set
    aside with the file they came from, which also serves as ``batch`` when
    the document does not carry one.
    """
    lines = (spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file"))
             .where(F.ltrim("line").startswith("{")))
    parsed = lines.withColumn("a", F.from_json("line", ARTICLE))
    ok = F.col("a").isNotNull() & F.col("a.doc_id").isNotNull()
    good = parsed.where(ok).select(
        *[F.col(f"a.{f.name}") for f in ARTICLE.fields if f.name != "batch"],
        F.coalesce("a.batch", "file").alias("batch")).select(*[f.name for f in ARTICLE.fields])
    bad = parsed.where(~ok).select("file", "line", F.lit("not an article document").alias("reject_reason"))
    return good, bad


def write_sentence_table(sentences: DataFrame, rejects: DataFrame, output_dir: str) -> None:
    """Write the sentence table and the rejects; a rerun replaces both."""
    sentences.write.mode("overwrite").parquet(f"{output_dir}/sentences")
    rejects.write.mode("overwrite").parquet(f"{output_dir}/rejected_documents")
