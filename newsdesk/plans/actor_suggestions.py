"""Help with the actor dictionary: draft entries for unknown people, and a test of their discovery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.text import upper_tokens
from newsdesk.functions.parse_trees import TREE_PARTS
from newsdesk.operators.phrases import leftmost_longest, match_all
from newsdesk.operators.syntax import node
from newsdesk.plans.articles import codes_at_date, sentences_of
from newsdesk.plans.discovery import rank_new_person_names, unknown_person_names
from newsdesk.plans.events import actor_and_agent_lexicon, parsed_sentences
from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

PHRASE_KEYS = ["doc_id", "sent_pos", "np_id"]
WITHHELD = ["HOLT", "QUADE", "VANCE", "LORNE", "OAKES"]


def phrases_around(sentences: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(doc_id, sent_pos, story_date, np_id, tokens, name)``: the innermost noun phrase around each candidate name.

    Only sentences that hold a name of their document are parsed.
    """
    names = candidates.groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    holding = sentences.join(names, "doc_id").where(F.arrays_overlap(upper_tokens("sentence"), "names"))
    around = F.filter(F.arrays_zip(F.col("tokens").alias("name"), F.col("token_np").alias("np_id")),
                      lambda t: F.array_contains("names", t["name"]) & t["np_id"].isNotNull())
    found = parsed_sentences(holding, TREE_PARTS).select("doc_id", "sent_pos", "story_date", "tokens", "nodes",
                                             F.explode(F.array_distinct(around)).alias("t"))
    phrase = node(F.col("t.np_id"))
    words = F.slice("tokens", phrase["first_token"], phrase["last_token"] - phrase["first_token"] + 1)
    return found.select("doc_id", "sent_pos", "story_date", "t.np_id", words.alias("tokens"), "t.name")


def suggest_new_actor_codes(sentences: DataFrame, actors: DataFrame, agents: DataFrame) -> DataFrame:
    """Per unknown person the actor code and the role most often named in the same noun phrase.

    Returns ``(name, n_docs, code, code_docs, role, role_docs)``. Documents
    are counted, so a name that one story repeats doesn't outweigh others;
    ties go to the smaller text.
    """
    candidates = materialize(unknown_person_names(sentences, actors), "unknown-names")
    phrases = materialize(phrases_around(sentences, candidates), "name-phrases")
    hits = match_all(phrases.dropDuplicates(PHRASE_KEYS), [*PHRASE_KEYS, "story_date"], "tokens",
                     actor_and_agent_lexicon(actors, agents), lexicon_cols=["kind", "role"])
    kept = leftmost_longest(hits, [*PHRASE_KEYS, "story_date"], rank=["kind", "phrase"])
    coded = codes_at_date(kept.where("kind = 'actor'").select(*PHRASE_KEYS, "phrase", "story_date").distinct(),
                          actors, PHRASE_KEYS)
    finds = (coded.select(*PHRASE_KEYS, F.lit("actor").alias("kind"), "code")
             .unionByName(kept.where("kind = 'agent'").select(*PHRASE_KEYS, "kind", F.col("role").alias("code")))
             .where("code IS NOT NULL"))
    counts = (phrases.select(*PHRASE_KEYS, "name").join(finds, PHRASE_KEYS).groupBy("name", "kind", "code")
              .agg(F.countDistinct("doc_id").alias("docs")))

    def commonest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("docs")).alias("less"), "code")))

    best = counts.groupBy("name").agg(commonest("actor").alias("a"), commonest("agent").alias("r"))
    return (candidates.groupBy("name").agg(F.countDistinct("doc_id").alias("n_docs")).join(best, "name", "left")
            .select("name", "n_docs", F.col("a.code").alias("code"), F.coalesce(-F.col("a.less"), F.lit(0)).alias("code_docs"),
                    F.col("r.code").alias("role"), F.coalesce(-F.col("r.less"), F.lit(0)).alias("role_docs")))


def rediscover_withheld_actors(sentences: DataFrame, actors: DataFrame, names: Sequence[str] = WITHHELD) -> DataFrame:
    """Leave the entries with one of ``names`` out of the dictionary, and see whether discovery ranks them.

    Returns ``(name, n_entries, n_docs, appearances, found)`` for every name.
    """
    wanted = sorted({name.upper() for name in names})
    texts = F.concat(F.array("root"), F.coalesce("aliases", F.array().cast("array<string>")))
    words = F.flatten(F.transform(F.array_compact(texts), lambda t: F.split(F.upper(t), " ")))
    held = F.array_intersect(words, F.array(*map(F.lit, wanted)))
    remaining = actors.where(F.size(held) <= 0)
    entries = actors.select("entry_no", F.explode(held).alias("name")).groupBy("name").agg(
        F.countDistinct("entry_no").alias("n_entries"))
    documents = (unknown_person_names(sentences, remaining).where(F.col("name").isin(wanted))
                 .groupBy("name").agg(F.countDistinct("doc_id").alias("n_docs")))
    ranking = rank_new_person_names(sentences, remaining).where(F.col("name").isin(wanted))
    asked = sentences.sparkSession.createDataFrame([(name,) for name in wanted], "name string")
    return (asked.join(entries, "name", "left").join(documents, "name", "left").join(ranking, "name", "left")
            .select("name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_entries", "n_docs", "appearances")))
            .withColumn("found", F.col("appearances") > 0))


# ---------------------------------------------------------------- jobs


def suggest_new_actor_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_new_actor_codes(sentences_of(spark, tables_dir), read_table(spark, tables_dir, "actors"),
                                   read_table(spark, tables_dir, "agents"))


def rediscover_withheld_actors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rediscover_withheld_actors(sentences_of(spark, tables_dir), read_table(spark, tables_dir, "actors"))
