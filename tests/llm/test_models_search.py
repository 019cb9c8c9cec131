"""Held-out accuracy of the trained models, and exact search against all inner products."""

import numpy as np
import pandas as pd

from tablefeed.llm import languages, quality, vector_search
from tests.llm.conftest import ODD_TEXTS


def test_quality_on_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    got = quality.document_quality(spark, folder).toPandas()
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    seen = got[got.held_out].merge(labels, on="doc_id")
    assert got.score.between(0, 1).all() and got.doc_id.is_unique
    assert (seen.predicted == seen.quality).mean() > 0.97
    assert seen[seen.quality == 1].predicted.mean() > 0.99


def test_odd_texts_have_scores(spark, documents):
    docs = documents(ODD_TEXTS * 3)
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(30)], "doc_id long, quality int, toxic int")
    model = quality.train_quality(docs, labels)
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    assert quality.train_quality(docs, labels.limit(0)) is None


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(3)
    scores, moves = rng.normal(size=4), rng.normal(size=(2, 2))
    weight = {y: np.exp(sum(scores[k] * y[k] for k in range(4)) + sum(moves[y[k], y[k + 1]] for k in range(3)))
              for y in np.ndindex(2, 2, 2, 2)}
    want = [sum(w for y, w in weight.items() if y[k]) / sum(weight.values()) for k in range(4)]
    got, _ = quality.forward_backward(np.append(scores, 0.5), moves, np.array([4, 1]))
    assert np.allclose(got[:4], want)


def test_languages_of_held_out_documents(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    got = languages.document_languages(spark, folder).toPandas()
    true = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").toPandas()
    seen = got[got.held_out].merge(true, on="doc_id")
    assert (seen.lang_pred == seen.lang).mean() > 0.98


def test_texts_without_letters_have_no_language(documents):
    docs = documents([None, "", "12 34 !", "abc"])
    rng = np.random.default_rng(1)
    model = languages.fit_bytes(rng.integers(97, 123, (20, languages.WINDOW)).astype(np.int16), np.arange(20) % 2,
                                ["aa", "bb"], steps=2)
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs, model).collect()}
    assert [got[k] for k in range(3)] == ["und"] * 3 and got[3] in ("aa", "bb")


def test_search_equals_all_inner_products(spark):
    rng = np.random.default_rng(2)
    vectors = {k: list(np.round(rng.normal(0, 0.3, 8), 1)) for k in range(3000)}
    vectors |= {3000: None, 3001: [0.1, None], 3002: [float("nan")] * 8, 3003: [], 3004: [0.5, -0.5], 3005: vectors[7]}
    table = spark.createDataFrame(pd.DataFrame({"vec_id": list(vectors), "embedding": list(vectors.values())}),
                                  "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    usable = {k: np.floor(256 * np.pad(np.array(v, float), (0, 8 - len(v)))).astype(int) for k, v in vectors.items()
              if v is not None and None not in v and np.isfinite(v).all()}
    want = set()
    for q in (k for k in usable if k % 50 == 0):
        best = sorted((-int(usable[q] @ v), k) for k, v in usable.items() if k != q)[:5]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == want
    assert vector_search.nearest(table.limit(0), table).count() == 0
