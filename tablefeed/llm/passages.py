"""Removing passages that an earlier document already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved
from tablefeed.llm.text_arrays import BLANKS, grams, text_slices, token_hashes, tokens, words_left

#: Words of a window; one that recurs is removed.
WINDOW = 13
#: Words of an anchor.  The anchor of a window is that of its phrases of so many words with the least hash.
ANCHOR = 5


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of the window that starts at each word: equal windows have equal anchors."""
    phrases = grams(words, ANCHOR)
    least, reach, wanted = phrases, 1, WINDOW - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least, np.append(least[step:], np.full(min(step, len(least)), np.iinfo(np.uint64).max)))
        reach += step
    return least


def shared_anchors(texts: DataFrame) -> DataFrame:
    """(text_hash, anchors): of every different text, the anchors that other texts have as well."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                starts, ends, rows = tokens(data, offsets, BLANKS)
                whole = words_left(rows, len(offsets) - 1) >= WINDOW
                anchor = window_anchors(token_hashes(data, starts, ends))[whole].view(np.int64)
                own = batch.column(0).to_numpy()[row:row + len(offsets) - 1][rows[whole]]
                change = np.ones(len(anchor), bool)
                change[1:] = (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(anchor[change]), pa.array(own[change])],
                                                 ["anchor", "text_hash"])

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not parts:
            return
        anchor, own = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((own, anchor))
        anchor, own = anchor[order], own[order]
        if not len(anchor):
            return
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        ends = np.append(starts[1:], len(anchor))
        keep = np.repeat(own[starts] != own[ends - 1], ends - starts)
        keep[1:] &= (anchor[1:] != anchor[:-1]) | (own[1:] != own[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(anchor[keep]), pa.array(own[keep])], ["anchor", "text_hash"])

    return (texts.select("text_hash", "text").mapInArrow(find, "anchor long, text_hash long").repartition("anchor")
            .mapInArrow(shared, "anchor long, text_hash long")
            .groupBy("text_hash").agg(F.collect_list("anchor").alias("anchors")))


def recurring_windows(texts: DataFrame) -> DataFrame:
    """(id, runs): where a text's windows start that also start in a text with a smaller id.

    A run (start << 32 | many) stands for equal windows in a row, as one repeated
    word makes them, so such texts cost no more than others.

    ``texts (id, text, anchors)`` are all different; only windows with one of
    the text's shared anchors can recur, and only those are compared.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                n = len(offsets) - 1
                starts, ends, rows = tokens(data, offsets, BLANKS)
                words, left = token_hashes(data, starts, ends), words_left(rows, n)
                anchors = batch.column(2).slice(row, n)
                lengths = np.array([len(x) for x in anchors])
                salt = np.arange(n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                wanted = anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ np.repeat(salt, lengths)
                at = np.flatnonzero((left >= WINDOW) & np.isin(window_anchors(words) ^ salt[rows], wanted))
                counts = np.bincount(rows, minlength=n)
                window, own = grams(words, WINDOW)[at].view(np.int64), rows[at]
                new = np.ones(len(at), bool)
                new[1:] = (window[1:] != window[:-1]) | (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)
                many = np.diff(np.append(np.flatnonzero(new), len(at)))
                start = (at - (np.cumsum(counts) - counts)[own])[new]
                yield pa.RecordBatch.from_arrays([
                    pa.array(window[new]), batch.column(0).take(pa.array(own[new] + row)),
                    pa.array(start << 32 | many)], ["window", "id", "run"])

    windows = saved(texts.select("id", "text", "anchors").mapInArrow(find, "window long, id long, run long"))
    first = windows.groupBy("window").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return (windows.join(first.where("first <> last"), "window").where("id > first")
            .groupBy("id").agg(F.collect_list("run").alias("runs")))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the words that a recurring window covers: id, n_words, n_removed, kept.

    A window is 13 consecutive words, compared as they are written.  It recurs
    if the same words also start in a document with a smaller id.  All windows
    are judged on the texts as given.  ``kept`` has the other words, joined by
    single blanks.

    A text that a smaller id has as a whole loses all its words if it has 13
    or more; so groups of copies of any size are settled by one comparison.
    Null, empty and blank texts have no words.  Ids are integers; rows with a
    null id are left out.  Other columns are ignored.
    """
    docs = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = docs.withColumn("text_hash", F.xxhash64("text"))
    firsts = saved(texts.groupBy("text_hash").agg(F.min("id").alias("first")))
    anchors = (shared_anchors(texts).join(firsts, "text_hash").select(F.col("first").alias("id"), "anchors"))
    found = recurring_windows(docs.join(anchors, "id"))
    copies = (texts.select("id", "text_hash").join(firsts, "text_hash").where("id <> first")
              .select("id", F.lit(None).cast("array<bigint>").alias("runs"), F.lit(True).alias("copy")))
    marks = saved(found.select("id", "runs", F.lit(False).alias("copy")).union(copies))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs, copy in zip(*(batch.column(k) for k in (1, 2, 3))):
                words = text.as_py().encode().split()
                if copy.as_py():
                    kept = [] if len(words) >= WINDOW else words
                elif runs.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    run = runs.values.to_numpy()
                    at, many = run >> 32, run & 0xFFFFFFFF
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + many - 1 + WINDOW, -1)
                    kept = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                else:
                    kept = words
                out.append((len(words), len(words) - len(kept), b" ".join(kept)))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "kept"])

    return (docs.join(marks, "id", "left").select("id", "text", "runs", "copy")
            .mapInArrow(cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a checksum of what is left of every document."""
    kept = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
