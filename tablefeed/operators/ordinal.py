"""Distributed numbering and running totals without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  These helpers split the order into coarse blocks (for example one
block per day), count each block with a map-side-combined aggregate, take
running totals over the small table of blocks, and number rows within their
block with a window partitioned by the block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordinal(df: DataFrame, block: Column, order: list[Column], name: str = "ord") -> DataFrame:
    """Add ``name``: 1-based position of each row in ``(block, *order)`` order.

    ``block`` must be non-decreasing in the wanted order (its first key, or a
    coarsening of it).  Rows per block and the number of blocks should both
    be small relative to the data (days of a price series are both).
    """
    blocked = df.withColumn("_block", block)
    counts = blocked.groupBy("_block").agg(F.count("*").alias("_n"))
    offsets = counts.select("_block", (F.sum("_n").over(
        Window.orderBy(F.col("_block").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    within = Window.partitionBy("_block").orderBy(*order)
    return (blocked.join(offsets, "_block", "left")
            .withColumn(name, (F.coalesce("_off", F.lit(0)) + F.row_number().over(within)).cast("bigint"))
            .drop("_block", "_off"))


def running_totals(df: DataFrame, partition: list[str], order: str, sums: dict[str, Column],
                   block_rows: int = 1 << 16) -> DataFrame:
    """Inclusive running sums of ``sums`` per ``partition`` in ``order`` order.

    ``order`` is a dense integer position (such as a line number), so a block
    of ``block_rows`` consecutive positions holds at most that many rows.
    The only window over a whole partition runs on one row per block.
    """
    blocked = df.withColumns({"_blk": F.floor(F.col(order) / F.lit(block_rows))}).withColumns(
        {f"_v_{k}": v for k, v in sums.items()})
    per_block = blocked.groupBy(*partition, "_blk").agg(*[F.sum(f"_v_{k}").alias(f"_b_{k}") for k in sums])
    before = Window.partitionBy(*partition).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select(*partition, "_blk", *[
        F.coalesce(F.sum(f"_b_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in sums])
    inside = Window.partitionBy(*partition, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = blocked.join(offsets, [*partition, "_blk"], "left")
    out = out.withColumns({k: F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(inside) for k in sums})
    return out.drop("_blk", *[f"_v_{k}" for k in sums], *[f"_o_{k}" for k in sums])
