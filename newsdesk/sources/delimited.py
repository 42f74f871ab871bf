"""Delimited text: typed rating rows from ``::`` lines, greedy pattern splits,
and key-tab-value part files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RATING_FIELDS = ("user_id", "item_id", "rating", "ts")

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite_double(text: Column) -> Column:
    """A decimal number written in plain or exponent form; null otherwise.

    Words such as ``NaN`` or ``Infinity``, a decimal comma and empty text
    all fail the pattern, so only finite numbers come through.
    """
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def _long(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def split_rating_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Check every ``user::item::rating::ts`` line and type its fields.

    Returns the input columns plus the typed fields and ``reject_reason``
    (null for a valid line). One trailing carriage return is dropped first;
    then exactly four fields must parse after trimming spaces.
    """
    body = F.regexp_replace(F.col(line_col), "\r\\z", "")
    parts = F.split(body, "::", -1)
    fields = [F.trim(F.get(F.col("_parts"), i)) for i in range(4)]
    typed = (lines
             .withColumn("_parts", parts)
             .withColumn("user_id", _long(fields[0]))
             .withColumn("item_id", _long(fields[1]))
             .withColumn("rating", _finite_double(fields[2]))
             .withColumn("ts", _long(fields[3])))
    n = F.size("_parts")
    reason = (F.when(F.trim(body) == "", F.lit("blank line"))
              .when(n != 4, F.concat(F.lit("expected 4 fields, found "), n.cast("string")))
              .when(F.col("user_id").isNull(), F.lit("bad user id"))
              .when(F.col("item_id").isNull(), F.lit("bad item id"))
              .when(F.col("rating").isNull(), F.lit("bad rating"))
              .when(F.col("ts").isNull(), F.lit("bad timestamp")))
    return typed.withColumn("reject_reason", reason).drop("_parts")


def parse_rating_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Valid ratings ``(user_id, item_id, rating, ts)`` and the rejected lines with a reason.

    The typed row is built once per line and kept only when every field
    parsed (a one-element array filtered and unpacked), so the field
    parsers are not evaluated again by a separate filter.
    """
    checked = split_rating_lines(lines, line_col)
    row = F.struct(*RATING_FIELDS, F.col("reject_reason"))
    good = (checked.select(F.inline(F.filter(F.array(row), lambda r: r["reject_reason"].isNull())))
            .select(*RATING_FIELDS))
    bad = checked.where(F.col("reject_reason").isNotNull()).select(line_col, "reject_reason")
    return good, bad


# Four fields with greedy groups; a field may hold anything but a line feed,
# so a trailing carriage return stays in the last field.
GREEDY_FOUR_FIELDS = r"^([^\n]*)::([^\n]*)::([^\n]*)::([^\n]*)\z"


def regex_rating_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Whole-line greedy split into four fields.

    The pattern's first group is greedy, so with extra separators it grows
    and the last three ``::`` separate the other fields. Lines with fewer
    than three separators, or with a line break, do not match and give no row.
    """
    line = F.col(line_col)
    matched = lines.where(line.rlike(GREEDY_FOUR_FIELDS))

    def grab(group: int) -> Column:
        return F.regexp_extract(line, GREEDY_FOUR_FIELDS, group)

    return matched.select(
        grab(1).alias("user_text"),
        grab(2).alias("item_text"),
        _finite_double(F.trim(grab(3))).alias("rating"),
        grab(4).alias("ts_text"),
    )


def write_key_value_text(df: DataFrame, path: str, key: str, values: Sequence[str],
                         value_sep: str = "\t") -> None:
    """Write ``key<TAB>value`` part files, several values joined by ``value_sep``.

    Null values are written as empty text; line breaks, tabs and backslashes
    inside a value are written as ``\\n``, ``\\r``, ``\\t`` and ``\\\\``, so a record
    stays on its line. Each task writes its own part
    file; nothing is gathered on the driver.
    """
    def escaped(name: str) -> Column:
        value = F.coalesce(F.col(name).cast("string"), F.lit(""))
        for raw, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            value = F.replace(value, F.lit(raw), F.lit(written))
        return value

    text = F.concat_ws("\t", escaped(key), F.concat_ws(value_sep, *[escaped(v) for v in values]))
    df.select(text.alias("value")).write.mode("overwrite").text(path)


def write_lines(df: DataFrame, path: str, column: str) -> None:
    """Write one text line per row from a single column."""
    df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias("value")).write.mode("overwrite").text(path)


def typed_fields(lines: DataFrame, schema: StructType, sep: str = "::", line_col: str = "line") -> DataFrame:
    """Split each line at ``sep`` into the fields of ``schema``, cast with ``try_cast``.

    Adds ``reject_reason``: a wrong field count or a non-empty field that
    does not cast. Fields are trimmed of spaces; empty text is null.
    """
    parts = F.split(F.regexp_replace(F.col(line_col), "\r\\z", ""), sep, -1)
    fields = [F.trim(F.get(F.col("_parts"), i)) for i in range(len(schema.fields))]
    typed = lines.withColumn("_parts", parts)
    bad = []
    for i, field in enumerate(schema.fields):
        raw = F.when(fields[i] != "", fields[i])
        value = raw if field.dataType.simpleString() == "string" else raw.try_cast(field.dataType)
        typed = typed.withColumn(field.name, value)
        bad.append(F.when(raw.isNotNull() & F.col(field.name).isNull(), F.lit(f"bad {field.name}")))
    n = F.size("_parts")
    reason = F.when(n != len(schema.fields), F.concat(F.lit(f"expected {len(schema.fields)} fields, found "),
                                                      n.cast("string")))
    for b in bad:
        reason = F.coalesce(reason, b)
    return typed.withColumn("reject_reason", reason).drop("_parts")


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = "::"
                   ) -> tuple[DataFrame, DataFrame]:
    """Typed rows of ``sep``-separated text files and the rejected lines with a reason.

    Lines are read as text, so a separator inside quotes has no special
    meaning and a malformed line never stops the job.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    checked = typed_fields(lines, schema, sep)
    good = checked.where(F.col("reject_reason").isNull()).select(*[f.name for f in schema.fields])
    bad = checked.where(F.col("reject_reason").isNotNull()).select("line", "reject_reason")
    return good, bad


def pattern_records(lines: DataFrame, pattern: str, schema: StructType, line_col: str = "line") -> DataFrame:
    """Lines matching the whole-line ``pattern``; group ``i`` fills field ``i`` of ``schema``.

    Lines that do not match give no row; a group that does not cast is null.
    """
    matched = lines.where(F.col(line_col).rlike(pattern))
    cols = []
    for i, field in enumerate(schema.fields, start=1):
        text = F.regexp_extract(F.col(line_col), pattern, i)
        cols.append((text if field.dataType.simpleString() == "string" else F.trim(text).try_cast(field.dataType))
                    .alias(field.name))
    return matched.select(*cols)


def feature_matrix(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(item_id, features)`` from lines of a space-separated id followed by numbers."""
    parts = F.split(F.trim(F.col(line_col)), r"\s+", -1)
    return lines.select(F.get(parts, 0).alias("item_id"),
                        F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda x: x.try_cast("double"))
                        .alias("features"))
