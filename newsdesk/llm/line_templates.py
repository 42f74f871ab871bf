"""Drop lines whose template recurs across documents: licences, banners, navigation.

Lines are parsed as log messages are, by a tree of fixed depth: the token
count picks a branch, the leading tokens a leaf. Within a leaf, a token that
recurs at its position is part of a template; any other is a variable field.
Lines that share a template then count together, though their fields differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.session import materialize
from newsdesk.sources.tables import read_table

LEADING = 3
FIELD = "<*>"
#: Words in a phrase, phrases that stand for a document, and how many of them may be stock phrases, and one more.
PHRASE, SAMPLED, TELLING = 3, 12, 4


def parsed_lines(texts: DataFrame, min_tokens: int) -> DataFrame:
    """``(text_id, at, line, line_id, leaf, phrases)`` for each line of ``(text_id, text)`` with enough tokens.

    Digits become a field and white space one blank, so tokens part at single
    blanks. Each line gives its phrases with the least hashes.
    """
    plain = F.regexp_replace(F.regexp_replace("text", "[0-9]+", FIELD), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    phrases = F.transform("tokens", lambda t, i: F.xxhash64(t, *(F.get("tokens", i + k) for k in range(1, PHRASE))))
    return (texts.select("text_id", F.posexplode(F.split(plain, "\n")).alias("at", "line"))
            .withColumn("line", F.trim("line"))
            .where((F.col("line") != "") & (F.substring_index("line", " ", min_tokens - 1) != F.col("line")))
            # a generator of one row, so that the line is split once for all that reads its tokens
            .select("*", F.explode(F.array(F.split("line", " "))).alias("tokens"))
            .select("text_id", "at", "line", F.xxhash64("line").alias("line_id"),
                    F.xxhash64(F.size("tokens"), F.substring_index("line", " ", LEADING)).alias("leaf"),
                    F.slice(F.sort_array(phrases), 1, SAMPLED // 2).alias("phrases")))


def document_hosts(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(text_id, host)``: equal for copies of one document, edited ones included, and different for others.

    Only texts with a line in one of the recurring ``leaves`` are looked at. A
    document is known by its own lines: those that don't recur, or, where the
    rarest fifth of its lines recur too, as in a copied document, those about
    as rare as these. Of the phrases with the least hashes in its own lines,
    the most frequent is the host, as edited copies still share most phrases.
    Up to three stock phrases, far more frequent than the rest, are left out,
    so they don't join different documents. Documents of one line have one
    host together, as nothing but the line itself tells them apart.
    """
    texts = materialize(lines.join(leaves, "leaf", "left_semi").select("text_id").distinct(), "line-texts")
    rare = F.get(F.sort_array("lines.seen"), F.floor((F.size("lines") - 1) / 5).cast("int"))
    own = F.filter("lines", lambda x: x["seen"] <= 2 * F.col("rare"))
    sampled = (lines.select("text_id", "leaf", "phrases").join(texts, "text_id", "left_semi")
               .join(leaves, "leaf", "left")
               .groupBy("text_id").agg(F.collect_list(F.struct(F.coalesce("seen", F.lit(1)).alias("seen"), "phrases")).alias("lines"))
               .withColumn("rare", rare)
               .select("text_id", (F.size("lines") == 1).alias("single"), F.explode(F.slice(F.sort_array(F.array_distinct(
                   F.flatten(F.transform(own, lambda x: x["phrases"])))), 1, SAMPLED)).alias("phrase")))
    sampled = materialize(sampled, "line-phrases")
    common = sampled.groupBy("phrase").agg(F.count("*").alias("documents"))
    ranked = F.sort_array(F.collect_list(F.struct("documents", "phrase")), asc=False)
    usual = F.get("ranked", F.least(F.size("ranked"), F.lit(TELLING)) - 1)["documents"]
    return (sampled.join(common, "phrase").groupBy("text_id").agg(F.first("single").alias("single"), ranked.alias("ranked"))
            .withColumn("usual", usual)
            .select("text_id", F.when(F.col("single"), F.lit(0)).otherwise(F.get(F.filter(
                "ranked", lambda x: x["documents"] <= 4 * F.col("usual")), F.lit(0))["phrase"]).alias("host")))


def drop_recurring_lines(docs: DataFrame, min_documents: int = 10, min_tokens: int = 2,
                         fixed_share: float = 0.6) -> DataFrame:
    """Remove lines of ``text`` whose template occurs in ``min_documents`` different documents or more.

    Digits are a variable field anywhere. A template needs ``fixed_share`` of
    its tokens fixed, and lines of fewer than ``min_tokens`` tokens stay.
    Copies of one document repeat all its lines, but aren't different
    documents: a template counts once per host (see ``document_hosts``), however
    many copies hold it and however often. So copies keep their text for the
    deduplication of whole documents.

    Returns every row with all its columns, whatever their names, ``text``
    without the dropped lines, and ``n_dropped``, which replaces a column of
    that name. A null text stays null; a text whose lines all go becomes
    empty. Repeated rows are treated alike.
    """
    text_id = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    lines = materialize(parsed_lines(docs.select(text_id.alias("text_id"), "text"), min_tokens), "parsed-lines")
    leaves = materialize(lines.select("leaf", "text_id").distinct().groupBy("leaf").agg(F.count("*").alias("seen"))
                         .where(F.col("seen") >= min_documents), "line-leaves")
    hosts = materialize(document_hosts(lines, leaves), "line-hosts")
    lines = lines.drop("phrases").join(leaves, "leaf", "left_semi").join(hosts, "text_id")
    lines = materialize(lines.withColumn("tokens", F.split("line", " ")).drop("line"), "line-candidates")

    each = lines.groupBy("leaf", "line_id").agg(F.first("tokens").alias("tokens"),
                                                F.countDistinct("host").alias("hosts"))
    tokens = each.select("leaf", "line_id", "hosts", F.posexplode("tokens").alias("position", "token"))
    fixed = (tokens.groupBy("leaf", "position", "token").agg(F.sum("hosts").alias("seen"))
             .where(F.col("seen") >= min_documents).drop("seen").withColumn("fixed", F.lit(True)))
    templates = (tokens.join(fixed, ["leaf", "position", "token"], "left").groupBy("leaf", "line_id")
                 .agg(F.avg(F.when(F.col("fixed"), 1.0).otherwise(0.0)).alias("share"),
                      F.sum(F.when(F.col("fixed"), F.xxhash64("position", "token")).otherwise(0)
                            .cast("decimal(38,0)")).alias("template"))
                 .where(F.col("share") >= fixed_share).drop("share"))
    templates = materialize(templates, "line-templates")
    recurring = (lines.select("leaf", "line_id", "host").distinct().join(templates, ["leaf", "line_id"])
                 .groupBy("leaf", "template").agg(F.countDistinct("host").alias("hosts"))
                 .where(F.col("hosts") >= min_documents))
    dropped = templates.join(recurring, ["leaf", "template"], "left_semi").select("leaf", "line_id")
    places = materialize(lines.join(dropped, ["leaf", "line_id"], "left_semi")
                         .groupBy("text_id").agg(F.collect_set("at").alias("places")), "line-places")

    text = F.col("row")["text"]
    kept = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("places", i))
    return (docs.drop("n_dropped").select(F.struct("*").alias("row"), text_id.alias("text_id")).join(places, "text_id", "left")
            .withColumn("row", F.col("row").withField("text", F.when(F.col("places").isNull(), text)
                                                      .otherwise(F.array_join(kept, "\n"))))
            .select("row.*", F.coalesce(F.size("places"), F.lit(0)).alias("n_dropped")))


def drop_recurring_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))
