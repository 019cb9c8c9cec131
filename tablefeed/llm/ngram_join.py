"""Documents linked by a high Jaccard similarity of their word shingles, found exactly."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved
from tablefeed.llm.text_arrays import BLANKS, LOWER, shingles, text_slices, token_hashes, tokens
from tablefeed.operators.components import link_labels

WIDTH = 5
#: Two sets are linked from 80 of 100 shared elements on.
PERCENT = 80
#: 64-bit words of a set's bitmap signature.
SIGNATURE = 16
#: Counters that tell common shingles from rare ones: 2 ** 22 numbers, whatever the input.
COUNTERS = 1 << 22
BLOCK = 1 << 16
#: Documents whose texts are fetched by sending their ids to every task; more are joined by shuffling.
SENT_IDS = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted by text and value, and the number of each text's."""
    starts, ends, rows = tokens(data, offsets, BLANKS)
    found, at = shingles(token_hashes(data, starts, ends, LOWER), rows, len(offsets) - 1, WIDTH)
    owner = rows[at]
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.bincount(owner[new], minlength=len(offsets) - 1)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each text's values; texts without any get 0."""
    out = np.zeros(len(counts), values.dtype)
    some = counts > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(counts) - counts)[some])
    return out


def _signatures(found: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A bitmap for each text with the bits set that an odd number of its shingles hash to."""
    width = 64 * SIGNATURE
    place = np.repeat(np.arange(len(counts)) * width, counts) + (found >> np.uint64(20)).astype(np.int64) % width
    odd = (np.bincount(place, minlength=len(counts) * width) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(-1, width), axis=1).view(np.int64)


def describe_sets(docs: DataFrame) -> DataFrame:
    """One row per document (id, n, set, signature) and, from each task, counts of its shingles in blocks.

    ``set`` identifies the document's set: the sum of its mixed hashes.
    """
    names = [f"s{k}" for k in range(SIGNATURE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.int32)
        out = ["id", "n", "set", *names, "block", "counts"]
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found, n = shingle_sets(data, offsets)
                np.add.at(counters, (found % np.uint64(COUNTERS)).astype(np.int64), np.int32(1))
                own = _sums(found * (found | np.uint64(1)), n).view(np.int64)
                none = pa.nulls(len(n), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n, pa.int64()), pa.array(own),
                     *(pa.array(np.ascontiguousarray(x)) for x in _signatures(found, n).T),
                     none, pa.nulls(len(n), pa.binary())], out)
        blocks = [k for k in range(COUNTERS // BLOCK) if counters[k * BLOCK:(k + 1) * BLOCK].any()]
        empty = pa.nulls(len(blocks), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [empty] * (3 + SIGNATURE) + [pa.array(blocks, pa.int32()), pa.array(
                [zlib.compress(counters[k * BLOCK:(k + 1) * BLOCK].tobytes(), 1) for k in blocks], pa.binary())], out)

    schema = f"id long, n long, set long, {', '.join(f'{x} long' for x in names)}, block int, counts binary"
    return docs.mapInArrow(run, schema)


def shingle_order(blocks: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                part = np.frombuffer(zlib.decompress(counts), np.int32).astype(np.int64)
                total[block] = total[block] + part if block in total else part
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [zlib.compress(x.tobytes(), 1) for x in total.values()], pa.binary())], ["block", "counts"])

    order = np.zeros(COUNTERS, np.int64)
    for row in blocks.repartition("block").mapInArrow(run, "block int, counts binary").collect():
        order[row["block"] * BLOCK:(row["block"] + 1) * BLOCK] += np.frombuffer(
            zlib.decompress(row["counts"]), np.int64)
    return np.minimum(order, np.iinfo(np.int32).max).astype(np.int32)


def shared_keys(docs: DataFrame, order: np.ndarray) -> DataFrame:
    """(key, set, hub, more) for rare shingles that several different sets have, ``hub`` being one of them.

    Ordered from rare to common, two linked sets of n elements must share one
    of their first n - ceil(0.8 n) + 1 elements.  Only those are keys.

    The hub is the set with the fewest shingles before the key.  Copies of one
    text have their own changes there, the text itself has none, so it is the
    hub of its copies, and more of them are linked with it than with each other.
    ``more`` says that the key has over two sets, so also pairs without the hub.
    """
    sent = docs.sparkSession.sparkContext.broadcast(order)  # COUNTERS numbers

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(0)):
                found, n = shingle_sets(data, offsets)
                own = np.repeat(_sums(found * (found | np.uint64(1)), n).view(np.int64), n)
                owner = np.repeat(np.arange(len(n)), n)
                rare = np.lexsort((found, sent.value[(found % np.uint64(COUNTERS)).astype(np.int64)], owner))
                place = np.arange(len(found)) - np.repeat(np.cumsum(n) - n, n)
                first = place <= np.repeat(n - -(-PERCENT * n // 100), n)
                yield pa.RecordBatch.from_arrays([pa.array(found[rare][first].view(np.int64)), pa.array(own[first]),
                                                  pa.array(place[first].astype(np.int32))], ["key", "set", "place"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[x.to_numpy() for x in b.columns] for b in batches]
        if not parts:
            return
        key, own, place = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((own, place, key))
        key, own = key[order], own[order]
        new = np.ones(len(key), bool)
        new[1:] = (key[1:] != key[:-1]) | (own[1:] != own[:-1])
        key, own = key[new], own[new]
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
        many = np.diff(np.append(starts, len(key)))
        hub, keep = np.repeat(own[starts], many), np.repeat(many > 1, many)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in (key, own, hub, np.repeat(many > 2, many))],
                                         ["key", "set", "hub", "more"])

    return (docs.select("text").mapInArrow(keys, "key long, set long, place int").repartition("key")
            .mapInArrow(shared, "key long, set long, hub long, more boolean"))


def may_link(a: str, b: str) -> Column:
    """Whether sizes and signatures leave room for a link between the sets in structs ``a`` and ``b``.

    Bits set in only one signature are elements in only one set, so they
    bound the overlap from above: (|a| + |b| - differing bits) / 2.
    """
    both = F.col(f"{a}.n") + F.col(f"{b}.n")
    apart = reduce(lambda x, y: x + y, [F.bit_count(F.col(f"{a}.s{k}").bitwiseXOR(F.col(f"{b}.s{k}")))
                                        for k in range(SIGNATURE)])
    sizes = 100 * F.least(f"{a}.n", f"{b}.n") >= PERCENT * F.greatest(f"{a}.n", f"{b}.n")
    return sizes & (100 * (both - apart) >= PERCENT * (both + apart))


def linked_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of ``pairs (a, b)`` whose sets are linked, by intersecting the sorted sets themselves."""
    pairs = saved(pairs.distinct())
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
              .join(sets, "set").select("set", F.col("first").alias("id")))
    wanted = saved(wanted)
    wanted = F.broadcast(wanted) if wanted.count() <= SENT_IDS else wanted

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                found, n = shingle_sets(data, offsets)
                parts = [x.tobytes() for x in np.split(found, np.cumsum(n)[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(parts, pa.binary())], ["set", "elements"])

    elements = docs.join(wanted, "id").select("set", "text").mapInArrow(run, "set long, elements binary")
    elements = saved(elements)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                same = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * same >= PERCENT * (len(x) + len(y) - same))
            yield pa.RecordBatch.from_arrays([x.filter(pa.array(keep, pa.bool_())) for x in batch.columns[:2]],
                                             ["a", "b"])

    return (pairs.join(elements.withColumnsRenamed({"set": "a", "elements": "x"}), "a")
            .join(elements.withColumnsRenamed({"set": "b", "elements": "y"}), "b")
            .select("a", "b", "x", "y").mapInArrow(check, "a long, b long"))


def size_band(n: Column) -> Column:
    """Bands in which the largest size is 1.25 times the smallest, so that links reach the next band at most."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(1.25))).cast("int")


def one_of_each(docs: DataFrame, info: DataFrame, sets: DataFrame) -> DataFrame:
    """The documents without those that only repeat another one's set.

    Leaving copies out saves work and changes no result, so they stay where too
    many would have to be sent to every task.
    """
    copies = saved(info.where("n > 0").select("id").join(sets.select(F.col("first").alias("id")), "id", "left_anti"))
    return docs.join(F.broadcast(copies), "id", "left_anti") if copies.count() <= SENT_IDS else docs


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shingles and component of every document: id, n_shingles, component_id.

    Documents are linked when the sets of their lower-cased 5-word shingles
    have a Jaccard similarity of 0.8 or more.  ``component_id`` is the smallest
    id reachable over links.

    Equal sets count as one from the start.  Sets that share a rare shingle
    meet twice: first each with one of the others, which joins up groups of
    near copies at a cost in proportion to their size; then, tile by tile of
    one shingle and neighbouring sizes, those not yet in one component.
    Signatures rule out most pairs before the exact intersection.

    Null, empty and blank texts have no shingles and are linked with nothing.
    Ids are integers; rows with a null id take no part.  Repeated ids are one
    document if their texts are equal.  Other columns of the input are ignored.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = saved(describe_sets(docs))
    info = described.where("block IS NULL").drop("block", "counts")
    order = shingle_order(described.where("block IS NOT NULL").select("block", "counts"))
    signature = F.struct("n", *[f"s{k}" for k in range(SIGNATURE)])
    sets = saved(info.where("n > 0").groupBy("set").agg(F.min("id").alias("first"), F.first(signature).alias("info")))
    keys = saved(shared_keys(one_of_each(docs, info, sets), order))

    def with_info(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(sets.select(F.col("set").alias(column), F.col("info").alias(f"{column}_info")), column)

    stars = (keys.where("set <> hub").groupBy(F.col("hub").alias("a"), F.col("set").alias("b"))
             .agg(F.count(F.lit(1)).alias("shared")))
    stars = saved(with_info(with_info(stars, "a"), "b").where(may_link("a_info", "b_info")).select("a", "b", "shared"))
    nearest = stars.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
    links = saved(linked_pairs(nearest.select("a", "b"), sets, docs))
    label = link_labels(links)

    def labelled(rows: DataFrame, column: str, name: str) -> DataFrame:
        known = label.select(F.col("node").alias(column), F.col("label").alias(name))
        return rows.join(known, column, "left").withColumn(name, F.coalesce(name, column))

    apart = labelled(labelled(stars, "a", "a_label"), "b", "b_label").where("a_label <> b_label").select("a", "b")
    wide = labelled(keys.where("more").select("key", "set"), "set", "label")
    mixed = wide.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y")
    tiles = (wide.join(mixed.select("key"), "key").join(sets.select("set", "info"), "set")
             .withColumn("band", size_band(F.col("info.n"))))
    left = tiles.select("key", "band", *[F.col(x).alias(f"a_{x}") for x in ("set", "label", "info")])
    right = tiles.select("key", F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"),
                         *[F.col(x).alias(f"b_{x}") for x in ("set", "label", "info")])
    once = F.expr("a_label <> b_label AND (a_info.n < b_info.n OR a_info.n = b_info.n AND a_set < b_set)")
    rest = (left.join(right, (left["key"] == right["key"]) & (left["band"] == right["band"])
                      & once & may_link("a_info", "b_info"))
            .select(F.col("a_set").alias("a"), F.col("b_set").alias("b")))
    label = link_labels(saved(links.union(linked_pairs(apart.union(rest), sets, docs))))

    member = (sets.select("set", "first").join(label.withColumnRenamed("node", "set"), "set", "left")
              .select("set", "first", F.coalesce("label", "set").alias("label")))
    least = member.groupBy("label").agg(F.min("first").alias("component"))
    member = member.join(least, "label").select("set", "component")
    return info.select("id", "n", "set").join(member, "set", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every document."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
