"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved
from tablefeed.llm.text_arrays import BLANKS, LINE_FEED, span_sums, text_slices, token_hashes, tokens

#: Labelled documents that the model is fitted on, at most; the choice is by a hash of the id.
TRAINING_DOCUMENTS = 3000
#: Lines that one of them gives at most, in a row around its middle.
TRAINING_LINES = 2000
THRESHOLD = 0.3
_letters = np.arange(256)
#: Kinds of bytes whose shares of a line are its features.
KINDS = [
    (_letters >= 65) & (_letters <= 90),
    (_letters >= 97) & (_letters <= 122),
    _letters >= 128,
    (_letters >= 48) & (_letters <= 57),
    np.isin(_letters, list(b".,;:'\"()-?")),
    np.isin(_letters, list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, byte length and document of every line that is not empty.

    A line's own features are its shares of letters, digits and signs, its
    length, its words' mean length and how many of its words repeat one of the
    three words before.  Those of the lines before and after it follow.  A
    document without any line has one line of zeros.
    """
    starts, ends, docs = tokens(data, offsets, LINE_FEED)
    length = ends - starts
    own = [span_sums(kind[data].astype(np.int64), starts, ends) / length for kind in KINDS]
    first, last, _ = tokens(data, offsets, BLANKS)
    hashes, line = token_hashes(data, first, last), np.searchsorted(starts, first, side="right") - 1
    again = np.zeros(len(first), bool)
    for back in (1, 2, 3):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (line[back:] == line[:-back])
    words = np.bincount(line, minlength=len(starts))
    own += [np.log1p(length) / 8, length / np.maximum(words, 1) / (length / np.maximum(words, 1) + 8),
            np.bincount(line, again, len(starts)) / np.maximum(words, 1)]
    own = np.column_stack(own).astype(np.float64)
    missing = np.setdiff1d(np.arange(len(offsets) - 1), docs)
    docs = np.concatenate([docs, missing])
    order = np.argsort(docs, kind="stable")
    docs, length = docs[order], np.concatenate([length, np.ones(len(missing), np.int64)])[order]
    own = np.concatenate([own, np.zeros((len(missing), own.shape[1]))])[order]
    same = (docs[1:] == docs[:-1])[:, None]
    edge = np.zeros((1, own.shape[1]))
    before, after = np.concatenate([edge, own[:-1] * same]), np.concatenate([own[1:] * same, edge])
    return np.column_stack([own, before, after, np.ones(len(own))]), length, docs


def forward_backward(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is bad, and expected moves between the two labels.

    ``scores`` holds each line's log weight of being bad (good: 0), ``moves``
    the log weights of label pairs, ``counts`` the lines of each document.  All
    documents advance together, the longest first, one line a step.
    """
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    active = len(counts) - np.searchsorted(np.sort(counts), np.arange(counts.max(initial=0)), side="right")
    weights = np.column_stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))])
    step = np.exp(moves)
    ahead, behind = np.empty_like(weights), np.ones_like(weights)
    for t, n in enumerate(active):
        at = first[:n] + t
        x = weights[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = x / x.sum(1, keepdims=True)
    for t in range(len(active) - 2, -1, -1):
        at = first[:active[t + 1]] + t
        x = (weights[at + 1] * behind[at + 1]) @ step.T
        behind[at] = x / x.sum(1, keepdims=True)
    both = ahead * behind
    later = np.ones(len(scores), bool)
    later[np.cumsum(counts) - counts] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * step * (weights[at] * behind[at])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass(frozen=True)
class LineModel:
    """Weights of line features and label pairs, and the curve from bad share to score."""

    weights: np.ndarray
    moves: np.ndarray
    slope: float
    base: float

    def bad_share(self, features: np.ndarray, length: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Length-weighted chance of bad lines, for each document."""
        bad, _ = forward_backward(features @ self.weights, self.moves, np.bincount(docs))
        return np.bincount(docs, bad * length) / np.bincount(docs, length)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        share = self.bad_share(*line_features(data, offsets))
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * share, -30, 30)))


def _ascend(gradient, size: int, steps: int, start: np.ndarray | None = None, rate: float = 0.2) -> np.ndarray:
    """Follow ``gradient`` uphill with steps scaled by its running moments."""
    x = np.zeros(size) if start is None else start.copy()
    mean, square = np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-9)
    return x


def fit_lines(features: np.ndarray, length: np.ndarray, docs: np.ndarray, good: np.ndarray) -> LineModel:
    """Learn line labels from document labels.

    Lines of good documents are good.  Lines of bad documents start as bad; a
    line model then takes back those that look like lines of good documents,
    and the random field is fitted to what is left.
    """
    width, counts = features.shape[1], np.bincount(docs)
    bad_doc = ~good[docs]
    labels = bad_doc.astype(float)
    weights = np.zeros(width)
    for _ in range(3):
        def slope(w, labels=labels):
            return features.T @ (labels - 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))) / len(labels) - 1e-4 * w
        weights = _ascend(slope, width, 80, weights)
        labels = bad_doc * (features @ weights > 0).astype(float)
    heads = np.cumsum(counts) - counts
    inner = np.setdiff1d(np.arange(len(docs)), heads)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1].astype(int), labels[inner].astype(int)), 1)

    def likelihood(x):
        bad, moves = forward_backward(features @ x[:width], x[width:].reshape(2, 2), counts)
        return np.concatenate([features.T @ (labels - bad), (seen - moves).ravel()]) / len(labels) - 1e-4 * x

    x = _ascend(likelihood, width + 4, 60, np.concatenate([weights, np.zeros(4)]), 0.1)
    model = LineModel(x[:width], x[width:].reshape(2, 2), 0.0, 0.0)
    share = np.column_stack([np.ones(len(counts)), model.bad_share(features, length, docs)])
    even = np.where(good, 0.5 / max(good.sum(), 1), 0.5 / max((~good).sum(), 1))

    def fit(w):
        return share.T @ (even * (good - 1 / (1 + np.exp(-np.clip(share @ w, -30, 30))))) - 1e-4 * w

    base, curve = _ascend(fit, 2, 400)
    return LineModel(model.weights, model.moves, float(curve), float(base))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all ids that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_quality(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineModel | None:
    """Fit a model on at most ``limit`` labelled documents that are not held out; None without any.

    The documents are chosen by their ids; only then are their texts read.
    Features are made where the documents are; only numbers reach the driver,
    of at most ``TRAINING_LINES`` lines of a document.
    """
    known = (labels.select("doc_id", F.col("quality").alias("label")).where("label IS NOT NULL")
             .where(~held_out()).join(docs.select("doc_id"), "doc_id", "left_semi"))
    known = saved(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    chosen = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("label", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                features, length, owner = line_features(data, offsets)
                many = np.bincount(owner)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                start = np.maximum(many - TRAINING_LINES, 0)[owner] // 2
                keep = (place >= start) & (place < start + TRAINING_LINES)
                features, length = features[keep], length[keep]
                cuts = np.cumsum(np.minimum(many, TRAINING_LINES))[:-1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(offsets) - 1).cast(pa.int32()),
                    pa.array([x.astype(np.float32).tobytes() for x in np.split(features, cuts)], pa.binary()),
                    pa.array([x.astype(np.int64).tobytes() for x in np.split(length, cuts)], pa.binary())],
                    ["label", "features", "length"])

    found = chosen.mapInArrow(run, "label int, features binary, length binary").collect()
    if not found:
        return None
    length = [np.frombuffer(r["length"], np.int64) for r in found]
    features = np.concatenate([np.frombuffer(r["features"], np.float32).reshape(len(n), -1)
                               for r, n in zip(found, length)]).astype(np.float64)
    owner = np.repeat(np.arange(len(found)), [len(n) for n in length])
    return fit_lines(features, np.concatenate(length), owner, np.array([r["label"] == 1 for r in found]))


def score_quality(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) to every row, from the whole text alone.

    Null and empty texts are scored as one empty line.  Without a model every
    score is 1.  All columns stay; an existing ``score`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.scores(data, offsets) for _, data, offsets in text_slices(batch.column(text))]
            scores = pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "score"])

    from pyspark.sql.types import DoubleType, StructField, StructType
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
