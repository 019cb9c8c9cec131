"""Shards of nearly equal size that never tear apart equal texts."""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.numbering import number_within

SHARDS = 40
HASH_RANGES = 1 << 16


def smallest_capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Start positions of the shards in ``sizes``, the largest shard being as small as can be.

    Binary search over the capacity; each candidate is checked by filling
    shards greedily in order, which over prefix sums is one bisection a shard.
    """
    sums = [0, *accumulate(sizes)]

    def fill(capacity: int) -> list[int] | None:
        starts = []
        at = 0
        while at < len(sizes):
            if len(starts) == shards:
                return None
            starts.append(at)
            at = bisect_right(sums, sums[at] + capacity) - 1
        return starts

    low, high = max([-(-sums[-1] // shards), *sizes]), sums[-1]
    while low < high:
        middle = (low + high) // 2
        if fill(middle) is None:
            low = middle + 1
        else:
            high = middle
    return fill(low) or []


def assign_ranges(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int], int]:
    """Place hash ranges: (shard of each oversized range, starts of the others, first shard of those).

    A range that alone exceeds a fair share of what is left (one text with
    very many copies) gets a shard of its own.  The others keep their order
    and are cut into the remaining shards.
    """
    own: dict[int, int] = {}
    left = sum(sizes.values())
    for unit, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if shards - len(own) < 2 or size * (shards - len(own)) <= left:
            break
        own[unit] = len(own)
        left -= size
    rest = sorted(sizes.keys() - own.keys())
    starts = smallest_capacity_cuts([sizes[u] for u in rest], shards - len(own))
    return own, [rest[i] for i in starts], len(own)


def shard_texts(docs: DataFrame, shards: int = SHARDS, ranges: int = HASH_RANGES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` shards whose byte sizes are nearly equal.

    A row weighs the UTF-8 bytes of its text plus 16.  The atomic groups are
    ranges of the text's hash, in hash order: equal texts always share a range
    and so a shard.  Only the ``ranges`` group sizes reach the driver, however
    many rows there are.

    Returns id, size, text_crc32, shard and slot (0, 1, ... within the shard).
    A null text weighs 16 and has no checksum; null texts count as equal.  An
    empty text is a text like others.  Repeated rows get a slot each.  An empty
    table gives no rows.  Other columns of the input play no part.
    """
    rows = docs.select(
        F.col(id_col), (F.coalesce(F.octet_length(text_col), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(text_col).alias("text_crc32"),
        F.pmod(F.xxhash64(text_col), F.lit(ranges)).cast("int").alias("_range"))
    found = rows.groupBy("_range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    own, starts, first = assign_ranges({r["_range"]: r["size"] for r in found}, shards)
    at = F.col("_range")
    shard = reduce(lambda a, b: a + b, [(at >= s).cast("int") for s in starts[1:]], F.lit(first))
    for unit, alone in own.items():
        shard = F.when(at == unit, alone).otherwise(shard)
    placed = rows.withColumn("shard", shard.cast("int")).drop("_range")
    return number_within(placed, "shard", [id_col], sum(r["n"] for r in found), "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with checksums of their texts."""
    return shard_texts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
