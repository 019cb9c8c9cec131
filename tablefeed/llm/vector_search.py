"""Exact nearest vectors by integer inner product, skipping candidates that cannot win."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BEST = 5
SCALE = 256
#: Vectors a shard and queries a block hold about; each pair of them is one group.
SHARD_ROWS = 16_384
QUERY_ROWS = 1_024
#: Rows of a shard that are scored before the thresholds are raised again.
STEP = 2_048


def quantized(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) with whole-number components floor(256 x); unusable vectors are left out."""
    values = F.transform(vector_col, lambda x: x.cast("double"))
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & good).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(values, lambda x: F.floor(x * SCALE).cast("long")).alias("vector"))


def signed_terms(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Vectors as weights of terms: each component is two, its positive and its negative part.

    Short vectors are filled up with zeros.
    """
    full = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(full, vectors):
        row[:len(vector)] = vector
    return np.concatenate([np.maximum(full, 0), np.maximum(-full, 0)], axis=1)


def best_in_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of each query's best candidates in one shard; all arrays hold signed terms.

    Two vectors' inner product is what they agree on (both parts positive, or
    both negative) less what they disagree on, so the first alone bounds it.
    A query's terms are sorted by the most they can add in this shard.  Those
    whose sum stays below the query's threshold are not essential: a candidate
    that has none of the others cannot win.  Essential terms are summed up for
    all candidates, the rest only where the bound still reaches the threshold.
    """
    width = queries.shape[1] // 2
    most = int(queries.max(initial=0)) * int(rows.max(initial=0)) * width
    kind = np.float32 if most < 1 << 23 else np.float64 if most < 1 << 52 else np.int64
    full_queries, full_rows = queries[:, :width] - queries[:, width:], rows[:, :width] - rows[:, width:]
    bounds = queries * rows.max(0, initial=0)
    by_bound = np.argsort(bounds, axis=1, kind="stable")
    sums = np.cumsum(np.take_along_axis(bounds, by_bound, 1), axis=1)
    floor = np.full(len(queries), np.iinfo(np.int64).min)
    kept = [np.zeros(0, np.int64)] * 3
    terms = rows.astype(kind)
    for at in range(0, len(rows), STEP):
        spare = sums < floor[:, None]
        slack = np.where(spare, sums, 0).max(1)
        essential = queries.copy()
        np.put_along_axis(essential, by_bound, np.where(spare, 0, np.take_along_axis(queries, by_bound, 1)), 1)
        bound = essential.astype(kind) @ terms[at:at + STEP].T + slack[:, None].astype(kind)
        query, row = np.nonzero(bound >= floor[:, None])
        row = row + at
        different = query_ids[query] != ids[row]
        query, row = query[different], row[different]
        score = np.concatenate([np.zeros(0, np.int64), *(
            np.einsum("ij,ij->i", full_queries[query[k:k + 65536]], full_rows[row[k:k + 65536]])
            for k in range(0, len(query), 65536))])
        kept = [np.concatenate(x) for x in zip(kept, (query, ids[row], score))]
        order = np.lexsort((kept[1], -kept[2], kept[0]))
        kept = [x[order] for x in kept]
        first = np.searchsorted(kept[0], kept[0], side="left")
        place = np.arange(len(first)) - first
        kept = [x[place < best] for x in kept]
        last = place[place < best] == best - 1
        floor[kept[0][last]] = kept[2][last]
    return query_ids[kept[0]], kept[1], kept[2]


def nearest(vectors: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """Each query's ``best`` other vectors: query_id, rank, vec_id, score; ties go to the smaller id.

    Candidates are dealt to shards and queries to blocks by hash.  Every block
    visits every shard, and the shards' best are merged: a shuffle of a few
    rows a query and shard.  Sizes of shards and blocks are fixed, so only
    their number grows.

    Vectors that are null or hold null or non-finite components take no part;
    an empty vector scores 0, and a shorter one counts as filled up with zeros.
    With fewer candidates than ``best``, all are returned.  Ids must be unique.
    Other columns are ignored.
    """
    rows, asked = quantized(vectors, id_col, vector_col), quantized(queries, id_col, vector_col)
    shards, blocks = max(1, ceil(rows.count() / SHARD_ROWS)), max(1, ceil(asked.count() / QUERY_ROWS))
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = asked.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    rows = rows.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), every)

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: tuple = ([], [], [])
        if len(left) and len(right):
            width = max(max(map(len, left["vector"])), max(map(len, right["vector"])), 1)
            found = best_in_shard(left["id"].to_numpy(), signed_terms(list(left["vector"]), width),
                                  right["id"].to_numpy(), signed_terms(list(right["vector"]), width), best)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))

    merged = (asked.groupBy("block", "shard").cogroup(rows.groupBy("block", "shard"))
              .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
