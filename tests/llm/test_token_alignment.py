"""Aligned tokens against whole texts encoded by the libraries and grouped by plain byte counts."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablefeed.llm import token_alignment
from tablefeed.llm.token_alignment import BYTE_VOCABULARY, PIECE_VOCABULARY, align_tokens, with_pair_support
from tablefeed.llm.tokenizing import tokenizer_text
from tests.llm.conftest import ODD_TEXTS

TEXTS = ODD_TEXTS + [
    "Some words, some more words: <|endoftext|> and <s> </s> <unk> <0x0A>", " lead", "tail  ", "tail\n ", "▁ mark",
    "\U00013000\U00013001 x́   nbsp　wide", "don't I'll  we've", "_" + "-" * 5000, "日本語" * 300,
    "tab\tin a\u0085 line end", "x\x00y \x1c z", "many   blanks    here", "ﬁ Å Ａ wide forms"]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY).read_bytes()


def plain_groups(text, a, b):
    """Lists of A and B ids between the bytes where tokens of both end."""
    if not text:
        return []
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    bytes_a = [token_alignment.byte_values(a.id_to_token(k)) for k in ids_a]
    bytes_b = [token_alignment.piece_values(b.id_to_piece(k)) for k in ids_b]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(ids_a):
        x, y, at_x, at_y = i + 1, j + 1, len(bytes_a[i]), len(bytes_b[j])
        while at_x != at_y:
            if at_x < at_y:
                at_x, x = at_x + len(bytes_a[x]), x + 1
            else:
                at_y, y = at_y + len(bytes_b[y]), y + 1
        groups.append((ids_a[i:x], ids_b[j:y]))
        i, j = x, y
    return groups


def expected(texts, model):
    a = Tokenizer.from_str(tokenizer_text(BYTE_VOCABULARY))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=model)
    groups = [plain_groups(t, a, b) for t in texts]
    links = [Counter() for _ in texts]
    for own, found in zip(links, groups):
        for xs, ys in found:
            for x, many in Counter(xs).items():
                for y, times in Counter(ys).items():
                    own[x, y] += many * times
    count = Counter(p for own in links for p in own)
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {k: (
        ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in g),
        sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(own.values()),
        sum(n for p, n in own.items() if count[p] == best[p[0]]), sum(n * count[p] for p, n in own.items()))
        for k, (g, own) in enumerate(zip(groups, links))}


@pytest.mark.parametrize("sent_pairs", [token_alignment.SENT_PAIRS, 3])
def test_alignment_equals_brute_force(documents, model, monkeypatch, sent_pairs):
    monkeypatch.setattr(token_alignment, "SENT_PAIRS", sent_pairs)
    aligned = align_tokens(documents(TEXTS), tokenizer_text(BYTE_VOCABULARY), model)
    got = {r.doc_id: (r.groups, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum)
           for r in with_pair_support(aligned).collect()}
    want = expected(TEXTS, model)
    assert {k: v for k, v in got.items() if v != want[k]} == {}
    assert len(got) == len(TEXTS)


def test_links_are_looked_up_in_slices_of_bounded_size(monkeypatch):
    monkeypatch.setattr(token_alignment, "SLICE_PAIRS", 100)
    sizes = [30, 0, 70, 1, 250, 0, *[9] * 50]
    lists = pa.array([list(range(n)) for n in sizes])[1:]
    found = list(token_alignment.pair_slices(lists))
    assert [k for at, to in found for k in range(at, to)] == list(range(len(lists)))
    assert all(to == at + 1 or sum(sizes[1:][at:to]) <= 100 for at, to in found)
    assert len(found) <= 2 + -(-sum(sizes) // 90)


def test_new_words_are_aligned_in_groups(model, monkeypatch):
    texts = [t for t in TEXTS if t]
    whole = token_alignment.Aligner(tokenizer_text(BYTE_VOCABULARY), model).texts(texts)
    whole = [[np.asarray(x).tolist() for x in row] for row in whole]
    monkeypatch.setattr(token_alignment, "AT_ONCE", 3)
    grouped = token_alignment.Aligner(tokenizer_text(BYTE_VOCABULARY), model).texts(texts)
    assert [[np.asarray(x).tolist() for x in row] for row in grouped] == whole


def test_no_documents(documents, model):
    aligned = align_tokens(documents([]), tokenizer_text(BYTE_VOCABULARY), model)
    assert with_pair_support(aligned).count() == 0


def test_stored_documents(spark, data_dir, model):
    for folder in ("sf0.001", "odd"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
        want = expected(texts.values(), model)
        rows = token_alignment.document_token_alignments(spark, f"{data_dir}/{folder}").collect()
        got = {r.doc_id: tuple(r)[1:] for r in rows}
        for k, doc in enumerate(texts):
            groups, *numbers = want[k]
            assert got[doc] == (*numbers, hashlib.sha256(groups.encode()).hexdigest() if groups else "")
