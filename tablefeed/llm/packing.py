"""Packing tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.numbering import number_within
from tablefeed.llm.storage import saved
from tablefeed.llm.tokenizing import Remembered, special_strings, tokenizer_text

SEQUENCE = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Words that the vocabulary's normalizer leaves as they are, and what often follows them.
PLAIN, PLAIN_STOP = re.compile("[a-z]+"), re.compile("([a-z]+)([.,])")


def fill_window(room: int, counts: dict[int, int]) -> tuple[int, dict[int, int]]:
    """The multiset of lengths whose sum comes closest to ``room`` from below.

    Subset sums are a bitset: bit s is set when some multiset sums to s.  Each
    step offers 1, 2, 4, ... pieces of one length; the bitsets before each step
    are kept, so that the counts can be traced back from the best sum.
    """
    sums, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left:
            take = min(many, left)
            steps.append((length, take, sums))
            sums |= sums << take * length & mask
            left, many = left - take, many * 2
        if sums >> room:
            break
    best = at = sums.bit_length() - 1
    used: dict[int, int] = defaultdict(int)
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            at -= take * length
            used[length] += take
    return best, dict(used)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Where the pieces of each length go: (whole, cut), both small tables of integers.

    The longest piece left opens a window and ``fill_window`` fills the rest;
    the same filling is repeated as often as the counts allow, so the plan
    grows with the number of lengths, not of pieces.  Where no filling is
    exact, the pieces of that length are cut into powers of two, which tile
    windows without gaps.

    whole: length, first rank, rank after the last, pieces a window, first
    window, offset there.  cut: length, first rank, part length, start of the
    part in its piece, position of the first such part on the tape of windows.
    """
    counts = {n: c for n, c in counts.items() if c}
    ranks: dict[int, int] = defaultdict(int)
    whole, cuts = [], []
    window = 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        best, used = fill_window(capacity - longest, counts)
        counts[longest] += 1
        if best < capacity - longest:
            cuts.append((longest, ranks[longest], counts.pop(longest)))
            continue
        used[longest] = used.get(longest, 0) + 1
        times = min(counts[n] // k for n, k in used.items())
        offset = 0
        for n, k in sorted(used.items(), reverse=True):
            whole.append((n, ranks[n], ranks[n] + times * k, k, window, offset))
            offset += n * k
            ranks[n] += times * k
            counts[n] -= times * k
            if not counts[n]:
                del counts[n]
        window += times
    parts = []
    tape = window * capacity
    for bit in reversed(range(capacity.bit_length())):
        for length, first, many in cuts:
            if length >> bit & 1:
                parts.append((length, first, 1 << bit, length >> bit + 1 << bit + 1, tape))
                tape += many << bit
    return (np.array(whole, np.int64).reshape(-1, 6), np.array(parts, np.int64).reshape(-1, 5))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str):
    """A function from a text to its token ids as little-endian 32-bit integers."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    special = special_strings(tokenizer_json)

    def encode(text: str) -> bytes:
        return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word_ids(word: str) -> bytes:
        if stop := PLAIN_STOP.fullmatch(word):
            return words[stop[1]] + words[stop[2]]
        if PLAIN.fullmatch(word):
            return array("I", [t.id for t in tokenizer.model.tokenize(word)]).tobytes()
        return encode(word)

    words = Remembered(word_ids)

    def ids(text: str | None) -> bytes:
        if not text:
            return b""
        if any(s in text for s in special):
            return encode(text)
        text = text.lower() if text.isascii() else text
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    return ids


def token_pieces(docs: DataFrame, tokenizer_json: str, end_id: int = END_ID, capacity: int = SEQUENCE,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ids, cut into full sequences and a rest, with a checksum of each piece.

    The vocabulary must drop white space and lower-case, so that words encode
    alike alone and in a text.  ``end_id`` ends each document; a null or empty
    text is that id alone.  ``part_crc32`` has the checksums of the rest's
    parts should it be cut into powers of two, longest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # bounded by the vocabulary
    end = end_id.to_bytes(4, "little")
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(shared.value)
        for batch in batches:
            out = []
            for key, text in zip(batch.column(0), batch.column(1)):
                ids = memoryview(encode(text.as_py()) + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start:4 * (start + capacity)]
                    length, at, parts = len(piece) // 4, 0, []
                    for bit in reversed(range(length.bit_length())):
                        if length >> bit & 1:
                            parts.append(zlib.crc32(piece[at:at + (4 << bit)]))
                            at += 4 << bit
                    out.append((key, start, length, zlib.crc32(piece), parts, total))
            cols = list(zip(*out)) or [()] * 6
            kinds = [batch.schema.types[0], pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
            keys = pa.array([k.as_py() for k in cols[0]], kinds[0])
            yield pa.RecordBatch.from_arrays([keys, *(pa.array(c, k) for c, k in zip(cols[1:], kinds[1:]))],
                                             ["id", "start", "length", "ids_crc32", "part_crc32", "doc_tokens"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, start long, length long, ids_crc32 long, "
                                  "part_crc32 array<long>, doc_tokens long").withColumnRenamed("id", id_col)


def place(rows: pd.DataFrame, whole: np.ndarray, cut: np.ndarray, capacity: int) -> pd.DataFrame:
    """Give ranked pieces their sequence and offset, cutting those that the plan cuts."""
    length, rank = rows["length"].to_numpy(), rows["rank"].to_numpy()
    wide = np.int64(1) << 40
    order = np.argsort(whole[:, 0] * wide + whole[:, 1])
    table = whole[order]
    at = np.searchsorted(table[:, 0] * wide + table[:, 1], length * wide + rank, side="right") - 1
    found = table[np.maximum(at, 0)] if len(table) else np.full((len(rows), 6), -1, np.int64)
    kept = (found[:, 0] == length) & (rank < found[:, 2])
    turn, slot = np.divmod(rank - found[:, 1], np.maximum(found[:, 3], 1))
    stay = rows[kept].assign(sequence_id=(found[:, 4] + turn)[kept],
                             offset=(found[:, 5] + slot * length)[kept])
    torn = rows[~kept].merge(pd.DataFrame(cut, columns=["length", "first", "part", "inside", "tape"]), on="length")
    tape = torn["tape"] + (torn["rank"] - torn["first"]) * torn["part"]
    nth = [bin(n >> int(p).bit_length()).count("1") for n, p in zip(torn["length"], torn["part"])]
    crc = [parts[k] for parts, k in zip(torn["part_crc32"], nth)]
    torn = torn.assign(start=torn["start"] + torn["inside"], length=torn["part"], ids_crc32=crc,
                       sequence_id=tape // capacity, offset=tape % capacity)
    return pd.concat([stay, torn[stay.columns]])


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE, id_col: str = "doc_id") -> DataFrame:
    """Arrange pieces from ``token_pieces`` in sequences of ``capacity`` tokens, nearly without padding.

    Only the number of pieces of each length reaches the driver: at most
    ``capacity`` numbers.  Only the last sequence can be short.  A length of
    which a third of all pieces are copies is numbered in parts like any other.
    Returns id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    An empty table gives no rows.
    """
    pieces = saved(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    whole, cut = plan_sequences(counts, capacity)
    ranked = number_within(pieces, "length", [id_col, "start"], sum(counts.values()), "rank")
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    kind = pieces.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield place(rows, whole, cut, capacity)[names]

    return ranked.mapInPandas(run, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, "
                                   "doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 4096 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_pieces(token_pieces(docs, tokenizer_text(VOCABULARY)))
