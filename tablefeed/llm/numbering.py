"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_within(rows: DataFrame, group: str, order: list[str], total: int, out: str,
                  rows_per_bucket: int = 1000) -> DataFrame:
    """Add ``out``: 0, 1, 2, ... within each value of ``group``, without gaps.

    A group may hold most of the table, so no task ever sees a whole group:
    rows are dealt to buckets by a hash of the ``order`` columns, each
    bucket is numbered on its own, and the bucket counts, summed up per group,
    shift the numbers.  ``total`` is the table's row count and sets the number
    of buckets.  The numbers depend on the rows alone, so a lost task can be
    run again.
    """
    buckets = max(1, ceil(total / rows_per_bucket))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shift = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_shift", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n"))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order)
    return (dealt.join(shift, [group, "_bucket"])
            .withColumn(out, (F.col("_shift") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_bucket", "_shift"))
