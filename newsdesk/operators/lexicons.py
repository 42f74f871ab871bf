"""Dictionary tables flattened into phrase rows that join on an equality key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.functions.dates import yyyymmdd


def actor_lexicon(actors: DataFrame) -> DataFrame:
    """One row per actor phrase and dated role code.

    An entry's phrases are its root and aliases, upper-cased and trimmed,
    each once; its roles keep their order as ``priority`` (1-based), with
    ``valid_to`` exclusive and null bounds unbounded. Entries without
    phrases or roles give no rows; every entry is kept, so a phrase that
    belongs to several entries appears under each.
    """
    phrases = F.array_distinct(F.filter(
        F.transform(F.concat(F.array(F.col("root")), F.coalesce(F.col("aliases"), F.array().cast("array<string>"))),
                    lambda p: F.upper(F.trim(p))),
        lambda p: p.isNotNull() & (p != "")))
    return (actors
            .select("entry_no", F.explode(phrases).alias("phrase"), "roles")
            .select("phrase", "entry_no", F.posexplode("roles").alias("pos", "role"))
            .select("phrase", "entry_no", (F.col("pos") + 1).cast("int").alias("priority"),
                    F.col("role.code").alias("code"),
                    yyyymmdd("role.valid_from").alias("valid_from"),
                    yyyymmdd("role.valid_to").alias("valid_to")))


def agent_lexicon(agents: DataFrame) -> DataFrame:
    """Role nouns as singular and plural phrases with their role codes.

    A null ``plural`` means the regular plural (final Y to IES, final S to
    ES, otherwise add S); an empty one means none. ``~XYZ`` is a suffix
    role and ``XYZ~`` a prefix role. A phrase that arises twice keeps the
    lowest entry number.
    """
    phrase = F.upper(F.trim("phrase"))
    regular = (F.when(phrase.endswith("Y"), F.concat(F.substring(phrase, F.lit(1), F.length(phrase) - 1), F.lit("IES")))
               .when(phrase.endswith("S"), F.concat(phrase, F.lit("ES")))
               .otherwise(F.concat(phrase, F.lit("S"))))
    plural = (F.when(F.col("plural").isNull(), regular)
              .when(F.trim("plural") == "", F.lit(None).cast("string"))
              .otherwise(F.upper(F.trim("plural"))))
    code = F.trim("code")
    kind = F.when(code.startswith("~"), F.lit("suffix")).when(code.endswith("~"), F.lit("prefix"))
    role = F.regexp_replace(code, "~", "")
    forms = F.filter(F.array(
        F.struct(phrase.alias("phrase"), F.lit("singular").alias("number")),
        F.struct(plural.alias("phrase"), F.lit("plural").alias("number"))), lambda f: f["phrase"].isNotNull())
    rows = agents.select("entry_no", F.explode(forms).alias("f"), kind.alias("kind"), role.alias("role")).select(
        F.col("f.phrase").alias("phrase"), "entry_no", F.col("f.number").alias("number"), "kind", "role")
    first = Window.partitionBy("phrase").orderBy(F.asc("entry_no"), F.desc("number"))
    return (rows.withColumn("_pick", F.row_number().over(first)).where("_pick = 1").drop("_pick")
            .select("phrase", "entry_no", "number", "kind", "role"))


def known_actor_words(actors: DataFrame) -> DataFrame:
    """Every space-separated word of two or more characters in any actor root or alias, upper-cased."""
    names = F.concat(F.array(F.col("root")), F.coalesce(F.col("aliases"), F.array().cast("array<string>")))
    return (actors.select(F.explode(names).alias("name"))
            .select(F.explode(F.split(F.upper(F.col("name")), " ")).alias("word"))
            .where(F.length("word") >= 2)
            .distinct())
