"""Shards, packed sequences and token counts against the tokenizer library and plain sums."""

import zlib
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablefeed.llm import packing, sharding, token_counts
from tablefeed.llm.tokenizing import tokenizer_text
from tests.llm.conftest import ODD_TEXTS

SPECIAL = ["a <|endoftext|> b  <|endoftext|>c", "it's  two  blanks ", " lead, end. e.g. x... y.) z"]


def best_largest(sizes, shards):
    cuts = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


@pytest.mark.parametrize("sizes", [[5, 1, 9, 2, 2, 7], [1], [3, 3, 3, 3], [10, 1, 1, 1, 1]])
def test_cuts_have_the_smallest_largest_shard(sizes):
    starts = sharding.smallest_capacity_cuts(sizes, 3)
    ends = [*starts[1:], len(sizes)]
    assert max(sum(sizes[a:b]) for a, b in zip(starts, ends)) == best_largest(sizes, 3)


def test_shards_keep_equal_texts_together(documents):
    texts = ODD_TEXTS + [f"text number {k % 300} {'x' * (k % 97)}" for k in range(3000)] + ["copy of one text"] * 1500
    rows = sharding.shard_texts(documents(texts), shards=7).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    home, slots = {}, {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        assert home.setdefault(texts[r.doc_id], r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_texts(documents([])).count() == 0


def test_packing_is_an_exact_round_trip(documents):
    texts = ODD_TEXTS + SPECIAL + [f"some words {k} again, " * (k % 60) for k in range(400)]
    model = tokenizer_text(packing.VOCABULARY)
    rows = packing.pack_pieces(packing.token_pieces(documents(texts), model)).collect()
    library = Tokenizer.from_str(model)
    left = {k: np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4") for k, t in enumerate(texts)}
    pieces, sequences = {}, {}
    for r in rows:
        assert r.doc_tokens == len(left[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(left[r.doc_id][r.start:r.start + r.length].tobytes())
        pieces.setdefault(r.doc_id, []).append((r.start, r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans, full in [(pieces[k], len(ids)) for k, ids in left.items()] + [(s, None) for s in sequences.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
        assert at == full if full else at <= packing.SEQUENCE
    assert sum(sum(n for _, n in s) < packing.SEQUENCE for s in sequences.values()) <= 1


def test_fillings_match_brute_force():
    for room, counts in [(10, {7: 1, 4: 2, 3: 1}), (9, {5: 3}), (4, {5: 2}), (30, {11: 2, 7: 3, 2: 1})]:
        sums = {0}
        for n, c in counts.items():
            sums = {s + k * n for s in sums for k in range(c + 1)}
        best, used = packing.fill_window(room, counts)
        assert best == max(s for s in sums if s <= room) == sum(n * k for n, k in used.items())
        assert all(used[n] <= counts[n] for n in used)


def test_token_counts_equal_the_library(documents):
    texts = ODD_TEXTS + SPECIAL + [" \n x", "tab\tand  \n\n new ", "1234 5,6 don't I'll"]
    model = tokenizer_text(token_counts.VOCABULARY)
    library = Tokenizer.from_str(model)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents(texts), model).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                   for k, t in enumerate(texts)}
