"""Event streams: code each arriving micro-batch of articles, and rank unknown
names from its event sentences.

Both handlers run the batch functions on the micro-batch and write its
rows under ``epoch=<id>`` together with the ``(doc_id, batch)`` copies they
saw. Readers keep, for every document, only the rows of its earliest
batch, so a document sent again later, a replayed micro-batch or a restart
never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.plans.articles import LEAD
from newsdesk.plans.discovery import article_person_tokens, count_mentions
from newsdesk.plans.events import (
    KEYS,
    clause_roles,
    compose_nested_events,
    count_issues,
    dedupe_story_events,
    dictionaries,
    emit_event_dyads,
    event_candidates,
    tag_actor_mentions,
    unmatched_noun_words,
    written_parses,
)
from newsdesk.session import materialize, run_folder
from newsdesk.sources.articles import ingest_articles
from newsdesk.streaming.articles import article_stream, top_names_per_article
from newsdesk.streaming.runner import read_epochs, run_batches, write_epoch


def _code_batch(batch: DataFrame, lex: dict[str, DataFrame]) -> dict[str, DataFrame]:
    sentences, _ = ingest_articles(batch, LEAD, ["sentence", "parse_sentence"])
    parsed = written_parses(sentences, lex["discards"])
    mentions = materialize(tag_actor_mentions(parsed, lex["actors"], lex["agents"]), "stream-mentions")
    roles = clause_roles(parsed, mentions, lex)
    events = materialize(emit_event_dyads(compose_nested_events(roles, lex["code_rules"])), "stream-events")
    return {"parsed": parsed, "mentions": mentions, "events": events}


def code_events_stream(stream: DataFrame, lex: dict[str, DataFrame], output: str, checkpoint: str,
                       available_now: bool = True):
    """Code each micro-batch into story events under ``output/events``."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        run = _code_batch(batch, lex)
        event_sentences = run["parsed"].join(run["events"].select(*KEYS).distinct(), KEYS, "left_semi")
        story = dedupe_story_events(run["events"], count_issues(event_sentences, lex["issues"]))
        batches = run["parsed"].select("doc_id", "batch").distinct()
        write_epoch(story.join(batches, "doc_id"), f"{output}/events", epoch_id)
        write_epoch(batch.select("doc_id", "batch").distinct(), f"{output}/copies", epoch_id)

    return run_batches(stream, handle, checkpoint, available_now)


def _earliest(spark: SparkSession, output: str, table: str) -> DataFrame:
    rows = read_epochs(spark, f"{output}/{table}")
    copies = read_epochs(spark, f"{output}/copies")
    if rows is None or copies is None:
        raise FileNotFoundError(f"nothing written under {output}")
    first = copies.groupBy("doc_id").agg(F.min("batch").alias("batch"))
    return rows.join(first, ["doc_id", "batch"], "left_semi")


def read_coded_events(spark: SparkSession, output: str) -> DataFrame:
    """Story events of the earliest copy of every document, one row per event."""
    rows = _earliest(spark, output, "events")
    cols = ["sent_ids", "issues"]
    return (rows.groupBy("doc_id", "story_date", "source", "target", "code")
            .agg(F.min_by(F.struct(*cols), "epoch").alias("r"))
            .select("doc_id", "story_date", "source", "target", "code", "r.*"))


def discover_actors_stream(stream: DataFrame, lex: dict[str, DataFrame], output: str, checkpoint: str,
                           available_now: bool = True, n: int = 10):
    """Per micro-batch, each article's top names among the unknown people of its event sentences."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        sentences, _ = ingest_articles(batch, fields=["sentence", "ner"])
        run = _code_batch(batch, lex)
        unmatched = unmatched_noun_words(run["parsed"], run["mentions"], run["events"])
        candidates = event_candidates(unmatched, article_person_tokens(sentences))
        top = top_names_per_article(count_mentions(sentences, candidates), n)
        batches = run["parsed"].select("doc_id", "batch").distinct()
        write_epoch(top.join(batches, "doc_id"), f"{output}/names", epoch_id)
        write_epoch(batch.select("doc_id", "batch").distinct(), f"{output}/copies", epoch_id)

    return run_batches(stream, handle, checkpoint, available_now)


def read_discovered(spark: SparkSession, output: str) -> DataFrame:
    """``(name, appearances)``: articles, each counted once, in which the name is a top name."""
    rows = _earliest(spark, output, "names")
    return rows.groupBy("name").agg(F.countDistinct("doc_id").cast("bigint").alias("appearances"))


# ---------------------------------------------------------------- jobs


def stream_code_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "code-stream")
    code_events_stream(article_stream(spark, tables_dir, glob="articles.parquet"), dictionaries(spark, tables_dir),
                       f"{folder}/output", f"{folder}/checkpoint").awaitTermination()
    return read_coded_events(spark, f"{folder}/output")


def stream_discover_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    folder = run_folder(spark, "discover-stream")
    discover_actors_stream(article_stream(spark, tables_dir, glob="articles.parquet"),
                           dictionaries(spark, tables_dir), f"{folder}/output", f"{folder}/checkpoint").awaitTermination()
    return read_discovered(spark, f"{folder}/output")
