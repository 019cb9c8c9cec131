"""How the tokens of two tokenizers correspond, in every text and over a whole corpus."""

from __future__ import annotations

import gc
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved
from tablefeed.llm.tokenizing import tokenizer_text

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A blank after something else than white space: no token of either tokenizer crosses it.
CUT = re.compile(r"(?<=\S) ")
#: A blank after white space, where no text is cut.
UNCUT = re.compile(r"\s ")
PIECE_BLANK = "▁"
#: Ids of the second tokenizer are below this, so that two ids fit in one number.
WIDE_BITS = 20
WIDE = 1 << WIDE_BITS
#: Bytes of words and results that a worker remembers, and what one takes, about; longer words are forgotten.
REMEMBERED_BYTES, ENTRY_BYTES, REMEMBERED_WORD = 256 << 20, 450, 64
#: Places that tell whether a word was seen before, by its hash.
SEEN_WORDS = 1 << 24
#: Texts are aligned in runs of about so many characters, their new words so many at once, in chunks of so many.
RUN, AT_ONCE, CHUNK = 1 << 20, 1 << 12, 16
#: Links of documents are counted and looked up in slices of about so many pairs of ids.
SLICE_PAIRS = 1 << 18
#: Pairs of ids whose counts are sent to all tasks at once (12 bytes each); more go in several turns.
SENT_PAIRS = 20_000_000


def byte_values(token: str) -> bytes:
    """The bytes that a byte-level token stands for.

    Printable Latin-1 characters stand for themselves; the other 68 bytes, in
    order, are written as the characters from U+0100 on.
    """
    return bytes(_byte_of[c] for c in token)


_plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
_byte_of = {chr(b): b for b in _plain} | {
    chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(_plain)))}


def piece_values(piece: str) -> bytes:
    """The bytes that a piece stands for: a byte written as <0xHH>, or text with blanks as U+2581."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace(PIECE_BLANK, " ").encode()


def refined_ends(ends: np.ndarray, clear: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte ends of tokens, of which only those marked ``clear`` are known from spans.

    Between two known ends, tokens split a character; their decoded bytes say where.
    """
    total = np.cumsum(lengths)
    last = np.maximum.accumulate(np.where(clear, np.arange(len(ends)), -1))
    known = last >= 0
    return np.where(known, ends[last] - total[last], 0) + total


def token_lists(found: Iterable[tuple[list[int], list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Ids and spans of many token lists in a row, and the length of each; no list is held longer than it takes to read."""
    ids, spans, many = array("q"), array("q"), []
    for own, places in found:
        ids.extend(own)
        spans.extend(chain.from_iterable(places))
        many.append(len(own))
    return np.array(ids, np.int64), np.array(spans, np.int64).reshape(-1, 2), many


def blank_words(text: str) -> list[str]:
    """The parts of a blank and ``text`` that are tokenized alone as in the text, each without its first blank."""
    return CUT.split(". " + text)[1:] if text[0] == " " or UNCUT.search(text) else text.split(" ")


class Aligner:
    """Aligns texts under a byte-level vocabulary (A) and a piece vocabulary (B), remembering words.

    A word's result is (groups, A tokens, B tokens, groups, links, pairs): the
    groups as text, four numbers, and the id pairs linked in it with their
    number of links.  It is None if a tokenizer does not give the word back.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(tokenizer_json)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, k in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[k] = byte_values(token)
        self.b_bytes = [piece_values(self.b.id_to_piece(k)) for k in range(self.b.get_piece_size())]
        self.a_length, self.b_length = (np.array([len(x) for x in y]) for y in (self.a_bytes, self.b_bytes))
        self.many_ids = max(len(self.a_bytes), len(self.b_bytes))
        self.shown = [f"{k}{sign}" for sign in ",|;" for k in range(self.many_ids)]
        self.known: dict[str, tuple | None] = {}
        self.old: dict[str, tuple | None] = {}
        self.held, self.seen = 0, np.zeros(SEEN_WORDS, bool)

    def spans(self, chunks: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For A and B: ids, ends in characters, and whether a token ends where a character does.

        A character that several tokens share lies in the spans of all of them
        (A), or in that of the last one (B).
        """
        shift = np.cumsum([0, *map(len, chunks)])
        found = (self.a.encode(c, add_special_tokens=False) for c in chunks)
        ids, spans, many = token_lists((e.ids, e.offsets) for e in found)
        spans += np.repeat(shift[:-1], many)[:, None]
        yield ids, spans[:, 1], np.append(spans[1:, 0] >= spans[:-1, 1], True)

        alone = {"ids": [self.b.piece_to_id(PIECE_BLANK)], "offsets": [(-1, 0)]}
        found = (self.b.encode_as_offset_mapping(c[1:]) if c != " " else alone for c in chunks)
        ids, spans, many = token_lists((e["ids"], e["offsets"]) for e in found)
        yield ids, spans[:, 1] + np.repeat(shift[:-1], many) + 1, spans[:, 1] > spans[:, 0]

    def align(self, words: list[str]) -> list[tuple | None]:
        """Results of words, each with a blank before it, that are tokenized together as each is alone."""
        chunks = [" " + " ".join(words[k:k + CHUNK]) for k in range(0, len(words), CHUNK)]
        raw = "".join(chunks).encode()
        (a, a_end, a_clear), (b, b_end, b_clear) = self.spans(chunks)
        if any(b"".join(map(x.__getitem__, ids.tolist())) != raw for x, ids in ((self.a_bytes, a), (self.b_bytes, b))):
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [None]

        # Spans give the ends of all tokens but those that share a character with the next one.
        at_byte = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        a_end = refined_ends(at_byte[a_end], a_clear, self.a_length[a])
        b_end = refined_ends(at_byte[b_end], b_clear, self.b_length[b])
        cuts = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_end), np.searchsorted(cuts, b_end)
        n_a, n_b = np.bincount(a_group), np.bincount(b_group)
        bounds = np.append(0, np.searchsorted(cuts, at_byte[np.cumsum(np.fromiter(map(len, words), np.int64) + 1)]) + 1)

        # A group's A tokens come before its B tokens; a sign after each tells what follows.
        place = np.concatenate([np.arange(len(a)) + (np.cumsum(n_b) - n_b)[a_group],
                                np.arange(len(b)) + np.cumsum(n_a)[b_group]])
        signs = [np.append(g[1:] != g[:-1], True) * k for g, k in ((a_group, 1), (b_group, 2))]
        tokens = np.empty(len(place), np.int64)
        tokens[place] = np.concatenate([a, b]) + np.concatenate(signs) * self.many_ids
        shown = list(map(self.shown.__getitem__, tokens.tolist()))

        x, x_times = np.unique(a_group * WIDE + a, return_counts=True)
        y, y_times = np.unique(b_group * WIDE + b, return_counts=True)
        y_kinds = np.bincount(y // WIDE)
        many = y_kinds[x // WIDE]
        left = np.repeat(np.arange(len(x)), many)
        first_y = (np.cumsum(y_kinds) - y_kinds)[x // WIDE] - np.cumsum(many) + many
        right = np.arange(len(left)) + np.repeat(first_y, many)
        pairs = np.column_stack([x[left] % WIDE * WIDE + y[right] % WIDE, x_times[left] * y_times[right]])
        pairs, width = pairs.tobytes(), pairs.itemsize * 2

        counts = np.column_stack([n_a, n_b, np.ones_like(n_a), n_a * n_b])
        totals = np.add.reduceat(counts, bounds[:-1]).tolist()
        at = np.append(0, np.cumsum(n_a + n_b))[bounds].tolist()
        to = (np.searchsorted(x[left] // WIDE, bounds) * width).tolist()
        return [("".join(shown[at[k]:at[k + 1]]), *total, pairs[to[k]:to[k + 1]]) for k, total in enumerate(totals)]

    def learn(self, words: set[str]) -> list[str]:
        """Make sure that the results of all words are known; returns those to forget after use.

        Most words of a corpus appear once, so a word is remembered from its
        second run of texts on; long words never are.
        """
        if self.held > REMEMBERED_BYTES // 2:
            self.known, self.old, self.held = {}, self.known, 0
        new = words - self.known.keys()
        results = {w: self.old[w] for w in new & self.old.keys()}
        new -= results.keys()
        # White space at a word's end would be tokenized otherwise with another word behind it.
        last = [w for w in new if not w or w[-1].isspace()]
        joined = list(new.difference(last))
        learned = [r for k in range(0, len(joined), AT_ONCE) for r in self.align(joined[k:k + AT_ONCE])]
        place = np.fromiter(map(hash, joined), np.int64, len(joined)) & SEEN_WORDS - 1
        again = self.seen[place]
        self.seen[place] = True
        if np.count_nonzero(self.seen) > SEEN_WORDS // 4:
            self.seen[:] = False
        results |= {w: r for w, r, x in zip(joined, learned, again.tolist()) if x and r and len(w) <= REMEMBERED_WORD}
        self.held += len(results) * ENTRY_BYTES
        once = {w: r for w, r in zip(joined, learned) if w not in results} | {w: self.align([w])[0] for w in last}
        self.known |= results
        self.known |= once
        return list(once)

    def texts(self, texts: list[str | None]) -> Iterator[tuple]:
        """(groups, A tokens, B tokens, groups, links, A ids, B ids, links of each pair) of every text."""
        words = [blank_words(t) if t else [] for t in texts]
        once = self.learn(set().union(*words))
        nothing = np.zeros(0, np.int64)
        for ws in words:
            parts = list(map(self.known.__getitem__, ws))
            if not parts or not all(parts):
                yield "", 0, 0, 0, 0, nothing, nothing, nothing
                continue
            shown, n_a, n_b, n_groups, n_links, pairs = zip(*parts)
            pairs = np.frombuffer(b"".join(pairs), np.int64).reshape(-1, 2)
            order = np.argsort(pairs[:, 0])
            code = pairs[order, 0]
            first = np.flatnonzero(np.append(True, code[1:] != code[:-1]))
            code, links = code[first], np.add.reduceat(pairs[order, 1], first)
            yield ("".join(shown)[:-1], sum(n_a), sum(n_b), sum(n_groups), sum(n_links),
                   code >> WIDE_BITS, code & WIDE - 1, links)
        for w in once:
            del self.known[w]


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """The worker's aligner, kept from task to task."""
    return Aligner(tokenizer_json, piece_model)


def runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``RUN`` characters each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + RUN, side="right")))
        yield at, to
        at = to


@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Make many small objects without searching them for cycles; a word's results have none."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Align the tokens that a byte-level vocabulary (A) and a piece vocabulary (B) give a text.

    Both encode a blank and the text.  Where tokens of both end at the same
    byte, the text is cut into groups.  The spans that the libraries report cut
    it coarsely; where tokens split a character, their bytes say where they end.
    All A and B tokens of a group are linked.

    Returns the id, ``groups`` (``a1,a2|b1;a3|b2``, ids in order), n_a, n_b,
    n_groups, n_links, and in ``a_ids``, ``b_ids`` and ``links`` every pair of
    ids that is linked, with its number of links.  Texts that are null, empty
    or not given back by both vocabularies have no tokens.  Repeated rows are
    aligned each; other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))  # bounded by the vocabularies
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["groups", "n_a", "n_b", "n_groups", "n_links"]

    def lists(parts: tuple[np.ndarray, ...], kind: type) -> pa.Array:
        ends = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(kind)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(*sent.value)
        for batch in batches:
            for at, to in runs(batch.column(1)):
                with without_cycle_search():
                    *plain, a, b, links = zip(*align.texts(batch.column(1)[at:to].to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at:to], *(pa.array(x) for x in plain),
                     lists(a, np.int32), lists(b, np.int32), lists(links, np.int64)],
                    ["id", *names, "a_ids", "b_ids", "links"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, groups string, n_a long, n_b long, n_groups long, n_links long, "
                                  "a_ids array<int>, b_ids array<int>, links array<long>").withColumnRenamed("id", id_col)


def pair_slices(lists: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose lists have about ``SLICE_PAIRS`` elements; a longer list is a range of its own."""
    total = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(lists):
        to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + SLICE_PAIRS, side="right")))
        yield at, to
        at = to


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many documents each pair of ids is linked: a, b, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # the texts are aligned by now
        for batch in batches:
            parts = []
            for at, to in pair_slices(batch.column(0)):
                a, b = (batch.column(k)[at:to].flatten().to_numpy() for k in (0, 1))
                parts.append(np.unique(a.astype(np.int64) * WIDE + b, return_counts=True))
            if parts:
                code, n = map(np.concatenate, zip(*parts))
                code, place = np.unique(code, return_inverse=True)
                n = np.bincount(place, n, len(code)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])

    return (aligned.select("a_ids", "b_ids").mapInArrow(run, "code long, n long")
            .groupBy("code").agg(F.sum("n").alias("n")))


def with_pair_support(aligned: DataFrame) -> DataFrame:
    """Add how well the corpus supports a document's links: ``n_best`` and ``count_sum``.

    A pair's count is the number of documents in which it is linked.
    ``count_sum`` adds up the counts of all links; ``n_best`` is the number of
    links whose count is the highest that their A id has anywhere.

    Pairs that one document alone has are not looked up: what is missing counts
    as one.  The others are sent to all tasks in turns of bounded size, each for
    a range of A ids.
    """
    spark = aligned.sparkSession
    counts = saved(pair_counts(aligned).where("n > 1"))
    per_id = counts.groupBy(F.expr(f"code div {WIDE}").alias("a")).agg(
        F.count(F.lit(1)).alias("pairs"), F.max("n").alias("best")).orderBy("a").collect()  # one row for an A id
    best = np.ones(max((r["a"] for r in per_id), default=0) + 2, np.int64)
    turns, room = [0], SENT_PAIRS
    for r in per_id:
        best[r["a"]] = r["best"]
        if r["pairs"] > room:
            turns.append(r["a"])
            room = SENT_PAIRS
        room -= r["pairs"]

    rows = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k, (low, high) in enumerate(zip(turns, [*turns[1:], WIDE])):
        table = counts.where(f"code >= {low * WIDE} AND code < {high * WIDE}").orderBy("code").toArrow()
        sent = spark.sparkContext.broadcast((table["code"].to_numpy(), table["n"].to_numpy().astype(np.int32), best))
        rows = _add_support(saved(rows) if k else rows, sent, low, high)
    return rows


def _add_support(rows: DataFrame, sent, low: int, high: int) -> DataFrame:
    """Add the support of the links whose A id is in [low, high)."""
    place = {name: rows.columns.index(name) for name in ("a_ids", "b_ids", "links", "n_best", "count_sum")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # the texts are aligned by now
        codes, counts, best = sent.value
        for whole in batches:
            for at, to in pair_slices(whole.column(place["a_ids"])):
                batch = whole[at:to]
                lists = batch.column(place["a_ids"])
                owner = np.repeat(np.arange(len(batch)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
                a, b, links = (batch.column(place[x]).flatten().to_numpy() for x in ("a_ids", "b_ids", "links"))
                here = (a >= low) & (a < high)
                owner, a, b, links = owner[here], a[here].astype(np.int64), b[here], links[here]
                n = np.ones(len(a), np.int64)
                if len(codes):
                    wanted = a * WIDE + b
                    found = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
                    n = np.where(codes[found] == wanted, counts[found], 1).astype(np.int64)
                top = n == best[np.minimum(a, len(best) - 1)]
                columns = list(batch.columns)
                for name, values in (("n_best", links * top), ("count_sum", links * n)):
                    total = columns[place[name]].to_numpy().copy()
                    np.add.at(total, owner, values)
                    columns[place[name]] = pa.array(total)
                yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def document_token_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How every document's tokens correspond under two vocabularies, and how usual its links are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY).read_bytes()
    aligned = align_tokens(docs, tokenizer_text(BYTE_VOCABULARY), model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = saved(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return with_pair_support(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
