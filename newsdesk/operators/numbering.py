"""Dense numbers for ids of any size, for libraries that only take 32-bit ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.session import materialize


def number_ids(rows: DataFrame, id_column: str, number_column: str) -> DataFrame:
    """``(id_column, number_column)``: every distinct non-null id once, numbered from 0 without gaps.

    Ids are numbered within their partition first and then shifted by the
    size of the partitions before it, so no task sees all of them; only one
    row per partition is gathered. The numbers are written to shared storage,
    so a lost executor doesn't change them.
    """
    place = F.monotonically_increasing_id()  # the partition in the upper 31 bits, the row in the lower 33
    placed = materialize(rows.select(id_column).where(F.col(id_column).isNotNull()).distinct()
                         .withColumn("_place", place), "numbered-ids")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(id_column, number.cast("int").alias(number_column)))
