"""News article jobs: ingestion, dates, lead sentences, discards, entities,
parse tokens and trees, casing, sentiment and re-assembly.

All jobs start from :func:`newsdesk.sources.articles.ingest_articles`:
one copy per document from its earliest batch, dated, with rejected
documents set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.functions.dates import day_number, story_date
from newsdesk.functions.parse_trees import constituents, leaves, normalized_parse
from newsdesk.functions.text import upper_tokens, whitespace_tokens
from newsdesk.operators.lexicons import actor_lexicon, agent_lexicon
from newsdesk.operators.phrases import LEXICON_BROADCAST_ROWS, leftmost_longest, match_all
from newsdesk.operators.relational import broadcast_if_small
from newsdesk.session import materialize
from newsdesk.sources.articles import first_copies, ingest_articles, write_sentence_table
from newsdesk.sources.tables import read_table

LEAD = 7


def lead_sentences(sentences: DataFrame, n: int = LEAD) -> DataFrame:
    """The opening ``n`` sentences of each story, the ones event coding reads."""
    return sentences.where(F.col("sent_pos") <= n)


def sentence_tokens(sentences: DataFrame) -> DataFrame:
    """Sentences with ``tokens``: white-space split, upper-cased."""
    return sentences.withColumn("tokens", upper_tokens("sentence"))


def discard_hits(sentences: DataFrame, discards: DataFrame) -> DataFrame:
    """``(doc_id, sent_pos, phrase, scope)`` for every discard phrase found in a sentence."""
    lex = discards.select(F.upper(F.trim("phrase")).alias("phrase"), F.lower(F.trim("scope")).alias("scope"))
    return match_all(sentence_tokens(sentences), ["doc_id", "sent_pos"], "tokens", lex,
                     lexicon_cols=["scope"]).select("doc_id", "sent_pos", "phrase", "scope")


def discard_stories(lead: DataFrame, discards: DataFrame) -> DataFrame:
    """Stories with a story-scope discard phrase in a lead sentence; the smallest such phrase."""
    return (discard_hits(lead, discards).where(F.col("scope") == "story")
            .groupBy("doc_id").agg(F.min("phrase").alias("phrase")))


def discard_sentences(lead: DataFrame, discards: DataFrame) -> DataFrame:
    """Lead sentences left after story-scope and then sentence-scope discards."""
    hits = materialize(discard_hits(lead, discards), "discard-hits")
    stories = hits.where(F.col("scope") == "story").select("doc_id").distinct()
    dropped = hits.where(F.col("scope") == "sentence").select("doc_id", "sent_pos").distinct()
    return (lead.join(stories, "doc_id", "left_anti")
            .join(dropped, ["doc_id", "sent_pos"], "left_anti"))


ENTITY_GROUP = r"\(([^,()]*),([^()]*)\)"


def entity_tokens(sentences: DataFrame) -> DataFrame:
    """Named-entity groups ``(TYPE,tok|tok)``, comma-separated or adjacent, as token rows."""
    groups = F.arrays_zip(F.regexp_extract_all("ner", F.lit(ENTITY_GROUP), 1).alias("ent_type"),
                          F.regexp_extract_all("ner", F.lit(ENTITY_GROUP), 2).alias("tokens"))
    return (sentences.select("doc_id", "sent_pos", F.posexplode(groups).alias("g", "grp"))
            .select("doc_id", "sent_pos", (F.col("g") + 1).cast("int").alias("group_pos"), "grp.ent_type",
                    F.posexplode(F.split("grp.tokens", r"\|", -1)).alias("t", "token"))
            .select("doc_id", "sent_pos", "group_pos", (F.col("t") + 1).cast("int").alias("token_pos"),
                    "ent_type", "token"))


def parse_tokens(sentences: DataFrame) -> DataFrame:
    """One row per parse leaf: position, tag and word."""
    return (sentences.select("doc_id", "sent_pos", F.posexplode(leaves("parse_sentence")).alias("p", "leaf"))
            .select("doc_id", "sent_pos", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("leaf.tag").alias("tag"), F.col("leaf.word").alias("word")))


def normalized_parses(sentences: DataFrame) -> DataFrame:
    """Canonical upper-case parse and its plain text per sentence."""
    parsed = sentences.where(F.col("parse_sentence").isNotNull()).withColumn("parse", normalized_parse("parse_sentence"))
    return parsed.select("doc_id", "sent_pos", "parse",
                         F.array_join(F.transform(leaves("parse"), lambda lf: lf["word"]), " ").alias("plain"))


def constituent_nodes(sentences: DataFrame) -> DataFrame:
    """Every constituent of every parsed sentence as a node row."""
    return (sentences.where(F.col("parse_sentence").isNotNull())
            .select("doc_id", "sent_pos", F.explode(constituents("parse_sentence")).alias("n"))
            .select("doc_id", "sent_pos", "n.node_id", "n.parent_id", "n.depth", "n.label",
                    "n.first_token", "n.last_token"))


def constituent_words(sentences: DataFrame) -> DataFrame:
    """Node rows as :func:`constituent_nodes` plus ``word`` (set on leaves)."""
    return (sentences.where(F.col("parse_sentence").isNotNull())
            .select("doc_id", "sent_pos", F.explode(constituents("parse_sentence")).alias("n"))
            .select("doc_id", "sent_pos", "n.*"))


def token_spellings(sentences: DataFrame) -> DataFrame:
    """``(token_lower, token, cnt)``: how often each spelling of each word occurs."""
    return (sentences.select(F.explode(whitespace_tokens("sentence")).alias("token"))
            .groupBy(F.lower("token").alias("token_lower"), "token").agg(F.count(F.lit(1)).alias("cnt")))


def restore_case(sentences: DataFrame) -> DataFrame:
    """Per lower-case word: its commonest spelling (ties to the smallest) and its count."""
    spellings = token_spellings(sentences)
    return spellings.groupBy("token_lower").agg(
        F.min_by("token", F.struct(F.negative("cnt"), F.col("token"))).alias("form"),
        F.sum("cnt").cast("bigint").alias("n"))


def case_error_rate(sentences: DataFrame) -> DataFrame:
    """Tokens whose spelling differs from their group's commonest spelling.

    Every token of a group is restored to the same form, so the errors of
    a group are its size minus the count of that form; no token-level join
    is needed.
    """
    spellings = token_spellings(sentences)
    groups = spellings.groupBy("token_lower").agg(F.sum("cnt").alias("n"), F.max("cnt").alias("top"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce(F.sum(F.col("n") - F.col("top")), F.lit(0)).cast("bigint").alias("n_errors"),
    ).select("n_tokens", "n_errors",
             F.when(F.col("n_tokens") > 0, F.col("n_errors") / F.col("n_tokens")).alias("error_rate"))


def sentiment_label(cls) -> F.Column:
    """``sad`` for 0 and 1, ``Neutral`` for 2, ``Happy`` for 3 and 4."""
    c = F.col(cls) if isinstance(cls, str) else cls
    return (F.when(c.isin(0, 1), F.lit("sad")).when(c == 2, F.lit("Neutral"))
            .when(c.isin(3, 4), F.lit("Happy")))


def article_sentiment(sentences: DataFrame) -> DataFrame:
    """Each article takes the class of its longest scored sentence, the earliest on ties."""
    scored = sentences.where(F.col("sentiment").isNotNull())
    best = scored.groupBy("doc_id").agg(
        F.max_by("sentiment", F.struct(F.length(F.coalesce("sentence", F.lit(""))), F.negative("sent_pos")))
        .alias("sentiment"))
    return best.select("doc_id", "sentiment", sentiment_label("sentiment").alias("label"))


def assemble_articles(sentences: DataFrame) -> DataFrame:
    """Nested article records rebuilt from the flat sentence table, sentences in order."""
    item = F.struct("sent_pos", "sentence_id", "sentence", "parse_sentence", "ner", "sentiment")
    return (sentences.groupBy("doc_id", "story_date")
            .agg(F.array_sort(F.collect_list(item)).alias("_s"))
            .select("doc_id", "story_date",
                    F.transform("_s", lambda s: F.struct(
                        s["sentence_id"].alias("sentence_id"), s["sentence"].alias("sentence"),
                        s["parse_sentence"].alias("parse_sentence"), s["ner"].alias("ner"),
                        s["sentiment"].alias("sentiment"))).alias("sentences")))


def actor_phrase_matches(lead: DataFrame, actors: DataFrame, agents: DataFrame) -> DataFrame:
    """Non-overlapping actor and role phrases per lead sentence, longest first, left to right."""
    lexicon = (actor_lexicon(actors).select("phrase").distinct().withColumn("kind", F.lit("actor"))
               .unionByName(agent_lexicon(agents).select("phrase").withColumn("kind", F.lit("agent"))))
    hits = match_all(sentence_tokens(lead), ["doc_id", "sent_pos"], "tokens", lexicon, lexicon_cols=["kind"])
    kept = leftmost_longest(hits, ["doc_id", "sent_pos"], rank=["kind", "phrase"])
    return kept.select("doc_id", "sent_pos", "start", "n_tokens", "phrase", "kind")


def winning_roles(actors: DataFrame) -> DataFrame:
    """Actor lexicon rows of the entry that wins each phrase (the highest entry number)."""
    lex = actor_lexicon(actors)
    winner = lex.groupBy("phrase").agg(F.max("entry_no").alias("entry_no"))
    return lex.join(winner, ["phrase", "entry_no"], "left_semi")


def roles_by_phrase(actors: DataFrame) -> DataFrame:
    """``(phrase, roles)``: the roles of each phrase's winning entry, by priority."""
    role = F.struct("priority", "code", "valid_from", "valid_to")
    return winning_roles(actors).groupBy("phrase").agg(F.sort_array(F.collect_list(role)).alias("roles"))


def role_at_date(roles: Column, date: Column) -> Column:
    """The code of the first dated role whose half-open range holds the date, else of the first undated role, else null."""
    def dated(r: Column) -> Column:
        return r["valid_from"].isNotNull() | r["valid_to"].isNotNull()

    def holds(r: Column) -> Column:
        return (r["valid_from"].isNull() | (date >= r["valid_from"])) & (r["valid_to"].isNull() | (date < r["valid_to"]))

    return F.coalesce(F.try_element_at(F.filter(roles, lambda r: dated(r) & holds(r)), F.lit(1))["code"],
                      F.try_element_at(F.filter(roles, lambda r: ~dated(r)), F.lit(1))["code"])


def codes_at_date(mentions: DataFrame, actors: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``code``: the role each mentioned phrase held on ``story_date``.

    ``mentions`` has ``keys``, ``phrase`` and ``story_date``, without repeated rows.
    """
    roles = broadcast_if_small(roles_by_phrase(actors), LEXICON_BROADCAST_ROWS)
    return mentions.join(roles, "phrase", "left").select(
        *keys, "phrase", "story_date", role_at_date(F.col("roles"), F.col("story_date")).alias("code"))


def actor_codes_at_date(sentences: DataFrame, actors: DataFrame) -> DataFrame:
    """The code each mentioned dictionary actor held on the story date.

    A phrase belonging to several entries takes the highest entry number.
    Among that entry's roles, the first dated role whose half-open range
    holds the date wins, else the first undated role, else null.
    """
    phrases = winning_roles(actors).select("phrase").distinct()
    mentions = (match_all(sentence_tokens(sentences), ["doc_id", "story_date"], "tokens", phrases)
                .select("doc_id", "phrase", "story_date").distinct())
    return codes_at_date(mentions, actors, ["doc_id"])


# ---------------------------------------------------------------- jobs


def sentences_of(spark: SparkSession, tables_dir: str, lead: int | None = None,
                 fields: Sequence[str] | None = None) -> DataFrame:
    """The sentence table of ``articles``, cut to the ``lead`` first sentences and to ``fields`` where given."""
    sentences, _ = ingest_articles(read_table(spark, tables_dir, "articles"), lead, fields)
    return sentences


def ingest_articles_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    sentences, rejects = ingest_articles(read_table(spark, tables_dir, "articles"))
    if output_dir:
        write_sentence_table(sentences, rejects, output_dir)
    return sentences


def normalize_article_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = first_copies(read_table(spark, tables_dir, "articles").select("doc_id", "batch", "date_line"))
    return docs.withColumn("story_date", story_date("date_line")).select(
        "doc_id", "date_line", "story_date", day_number("story_date").alias("day_number"))


def lead_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentences_of(spark, tables_dir, LEAD, fields=["sentence"]).select("doc_id", "sent_pos", "sentence")


def discard_stories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return discard_stories(sentences_of(spark, tables_dir, LEAD, fields=["sentence"]), read_table(spark, tables_dir, "discards"))


def discard_sentences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = discard_sentences(sentences_of(spark, tables_dir, LEAD, fields=["sentence"]), read_table(spark, tables_dir, "discards"))
    return kept.select("doc_id", "sent_pos", "sentence")


def entity_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_tokens(sentences_of(spark, tables_dir, fields=["ner"]))


def parse_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_tokens(sentences_of(spark, tables_dir, fields=["parse_sentence"]))


def normalized_parses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_parses(sentences_of(spark, tables_dir, fields=["parse_sentence"]))


def constituent_nodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constituent_nodes(sentences_of(spark, tables_dir, LEAD, fields=["parse_sentence"]))


def restore_case_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_case(sentences_of(spark, tables_dir, fields=["sentence"]))


def case_error_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return case_error_rate(sentences_of(spark, tables_dir, fields=["sentence"]))


def article_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return article_sentiment(sentences_of(spark, tables_dir, fields=["sentence", "sentiment"]))


def assemble_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assemble_articles(sentences_of(spark, tables_dir))


def actor_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_lexicon(read_table(spark, tables_dir, "actors"))


def agent_lexicon_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return agent_lexicon(read_table(spark, tables_dir, "agents"))


def actor_phrase_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_phrase_matches(sentences_of(spark, tables_dir, LEAD, fields=["sentence"]), read_table(spark, tables_dir, "actors"),
                                read_table(spark, tables_dir, "agents"))


def actor_codes_at_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return actor_codes_at_date(sentences_of(spark, tables_dir, fields=["sentence"]), read_table(spark, tables_dir, "actors"))
