"""Language of documents from a recurrent network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.quality import held_out
from tablefeed.llm.text_arrays import text_slices

#: Labelled documents that the network is fitted on, at most; the choice is by a hash of the id.
TRAINING_DOCUMENTS = 1500
#: The network reads texts in windows of so many bytes, each from a fresh state.
WINDOW = 128
UNITS = 8
UNKNOWN = "und"
#: Windows that advance together: few enough for their states to stay in the processor's cache.
TOGETHER = 2048
PAD = 256


def windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text cut into windows of ``width`` bytes, the last one padded, and each window's text."""
    length = np.diff(offsets)
    many = -(-length // width)
    owner = np.repeat(np.arange(len(length)), many)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * width
    at = (offsets[owner] + start)[:, None] + np.arange(width)
    inside = at < offsets[owner + 1][:, None]
    padded = np.append(data, np.uint8(0)).astype(np.int16)
    return np.where(inside, padded[np.minimum(at, len(data))], np.int16(PAD)), owner


def squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|) in place: between -1 and 1 like tanh, at a fraction of its time.  Slope: (1 - |y|) ** 2."""
    size = np.abs(x)
    size += np.float32(1)
    x /= size
    return x


@dataclass
class Direction:
    """A gated recurrent layer that reads windows one way.

    The first axis of ``inputs`` and ``recurrent`` is the gate: reset, update,
    candidate.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    candidate: np.ndarray

    @staticmethod
    def random(rng: np.random.Generator, units: int) -> Direction:
        return Direction(rng.normal(0, 0.3, (3, PAD + 1, units)).astype(np.float32),
                         rng.normal(0, 1 / np.sqrt(units), (3, units, units)).astype(np.float32),
                         np.zeros(units, np.float32))

    def read(self, columns: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte; ``columns`` has one row for each step.  Padding resets the state."""
        half = np.float32(0.5)
        state = np.zeros((columns.shape[1], len(self.candidate)), np.float32)
        states = np.empty((len(columns), *state.shape), np.float32)
        padded = (columns == PAD).any(1)
        for t, byte in enumerate(columns):
            given, own = self.inputs.take(byte, axis=1), state @ self.recurrent
            gates = own[:2]
            gates += given[:2]
            squash(gates)
            gates *= half
            gates += half
            inner = own[2]
            inner += self.candidate
            fresh = gates[0] * inner
            fresh += given[2]
            squash(fresh)
            if trace is not None:
                trace.append((state, gates, inner, fresh))
            state = np.subtract(state, fresh, out=states[t])
            state *= gates[1]
            state += fresh
            if padded[t]:
                state[byte == PAD] = 0
        return states

    def learn(self, columns: np.ndarray, trace: list, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of the three arrays from those of the states."""
        inputs, recurrent, candidate = (np.zeros_like(x) for x in (self.inputs, self.recurrent, self.candidate))
        back = self.recurrent.transpose(0, 2, 1)
        later = np.zeros_like(wanted[0])
        for t in range(len(columns) - 1, -1, -1):
            state, (reset, update), inner, fresh = trace[t]
            d = wanted[t] + later
            d[columns[t] == PAD] = 0
            d_fresh = d * (1 - update) * (1 - np.abs(fresh)) ** 2
            d_reset = d_fresh * inner * (1 - np.abs(2 * reset - 1)) ** 2 / 2
            d_update = d * (state - fresh) * (1 - np.abs(2 * update - 1)) ** 2 / 2
            d_own = np.stack([d_reset, d_update, d_fresh * reset])
            recurrent += state.T @ d_own
            candidate += d_own[2].sum(0)
            for slopes, gate in zip(inputs, (d_reset, d_update, d_fresh)):
                np.add.at(slopes, columns[t], gate)
            later = d * update + (d_own @ back).sum(0)
        return [inputs, recurrent, candidate]


@dataclass
class ByteLabeller:
    """Labels every byte of a window with a language from the states of both directions."""

    languages: list[str]
    ahead: Direction
    behind: Direction
    output: np.ndarray
    bias: np.ndarray

    def chances(self, ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Chances by language (first axis), step and window."""
        units = ahead.shape[-1]
        scores = [ahead @ a + behind @ b + c for a, b, c in zip(self.output[:units].T, self.output[units:].T, self.bias)]
        scores = np.exp(np.clip(scores, -40, 40))
        scores /= scores.sum(0)
        return scores

    def document_chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean over all bytes of each text of the chances of every language."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        cut, owner = windows(data, offsets, WINDOW)
        for at in range(0, len(cut), TOGETHER):
            columns = np.ascontiguousarray(cut[at:at + TOGETHER].T)
            chances = self.chances(self.ahead.read(columns), self.behind.read(columns[::-1])[::-1])
            chances *= columns != PAD
            for k, pooled in enumerate(chances.sum(1)):
                total[:, k] += np.bincount(owner[at:at + TOGETHER], pooled, len(total))
        return total / np.maximum(np.diff(offsets), 1)[:, None]


def fit_bytes(cut: np.ndarray, labels: np.ndarray, languages: list[str], units: int = UNITS,
              steps: int = 300, batch: int = 192, width: int = 48) -> ByteLabeller:
    """Train the network on windows whose bytes all carry their document's language."""
    rng = np.random.default_rng(7)
    model = ByteLabeller(languages, Direction.random(rng, units), Direction.random(rng, units),
                         rng.normal(0, 0.3, (2 * units, len(languages))).astype(np.float32),
                         np.zeros(len(languages), np.float32))
    weights = [model.ahead.inputs, model.ahead.recurrent, model.ahead.candidate, model.behind.inputs,
               model.behind.recurrent, model.behind.candidate, model.output, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    chance = 1 / np.bincount(labels, minlength=len(languages))[labels]
    for step in range(1, steps + 1):
        pick = rng.choice(len(cut), batch, p=chance / chance.sum())
        columns = np.ascontiguousarray(cut[pick, :width].T)
        traces: tuple[list, list] = ([], [])
        ahead = model.ahead.read(columns, traces[0])
        behind = model.behind.read(columns[::-1], traces[1])[::-1]
        error = np.moveaxis(model.chances(ahead, behind), 0, 2)
        error[:, np.arange(batch), labels[pick]] -= 1
        error[columns == PAD] = 0
        error /= max((columns != PAD).sum(), 1)
        wanted = error @ model.output.T
        slopes = [*model.ahead.learn(columns, traces[0], wanted[:, :, :units]),
                  *model.behind.learn(columns[::-1], traces[1], wanted[::-1, :, units:]),
                  np.tensordot(np.concatenate([ahead, behind], axis=2), error, ((0, 1), (0, 1))), error.sum((0, 1))]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_languages(docs: DataFrame, limit: int = TRAINING_DOCUMENTS, each: int = 8) -> ByteLabeller | None:
    """Fit the network on windows of at most ``limit`` documents with a language that are not held out.

    Up to ``each`` windows, spread over the text, stand for a document.  None
    if no document has a language and a text.
    """
    chosen = (docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND length(text) > 0").where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("lang", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                cut, owner = windows(data, offsets, WINDOW)
                many = np.bincount(owner)
                place = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)
                keep = place % np.maximum(-(-many // each), 1)[owner] == 0
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(owner[keep] + row)),
                    pa.array([x.tobytes() for x in cut[keep]], pa.binary())], ["lang", "bytes"])

    found = chosen.mapInArrow(run, "lang string, bytes binary").collect()
    if not found:
        return None
    languages = sorted({r["lang"] for r in found})
    return fit_bytes(np.stack([np.frombuffer(r["bytes"], np.int16) for r in found]),
                     np.array([languages.index(r["lang"]) for r in found]), languages)


def identify_languages(docs: DataFrame, model: ByteLabeller | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language and its chance for every whole text: id, lang_pred, score.

    A null text, and one without any letter, is ``und`` with score 0, as is
    every text when there is no model.  Ties go to the language first in
    alphabetical order.  Repeated rows are labelled alike.
    """
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    narrow = docs.select(F.col(id_col).alias("id"), F.when(letters, F.col(text_col)).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                known = np.diff(offsets) > 0
                if model is None:
                    names, score = [UNKNOWN] * len(known), np.zeros(len(known))
                else:
                    chances = model.document_chances(data, offsets)
                    names = [model.languages[k] if x else UNKNOWN for k, x in zip(chances.argmax(1), known)]
                    score = np.where(known, np.minimum(chances.max(1), 1), 0)
                yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(score, pa.float64())],
                                                 ["id", "lang_pred", "score"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text")
    return identify_languages(docs, train_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
