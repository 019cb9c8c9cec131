"""Similar documents, repeated passages, boilerplate lines and benchmark overlaps against brute force."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tablefeed.llm import contamination, line_spread, ngram_join, passages
from tests.llm.conftest import ODD_TEXTS


def made_up_texts(n=240):
    """Made up for the test: random words, near copies of them and a passage that many texts share."""
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    common = " ".join(rng.choices(words, k=20))
    texts = []
    for k in range(n):
        if texts and k % 3:
            copy = texts[rng.randrange(len(texts))].split(" ")
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randrange(3, 120))) + (f" {common}" if k % 2 else ""))
    return ODD_TEXTS + texts


def test_components_equal_all_pairs(documents):
    texts = made_up_texts()
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents(texts)).collect()}
    assert got == {k: (len(s), find(k)) for k, s in enumerate(sets)}


def test_only_first_passages_stay(documents):
    texts = made_up_texts()
    first, want = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for k, w in enumerate(split):
        for i in range(len(w) - 12):
            first.setdefault(tuple(w[i:i + 13]), k)
    for k, w in enumerate(split):
        gone = {j for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < k for j in range(i, i + 13)}
        want[k] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in passages.without_repeated_passages(documents(texts)).collect()}
    assert got == want


def test_lines_on_many_sites_go(documents):
    sites = [f"s{k}" for k in range(12)] + [None]
    texts = [f"own text of page {k} and more\n Read more \nrare {k % 13}" for k in range(130)]
    texts += ["Read more"] * 2 + ODD_TEXTS
    table = documents(texts, sites).withColumn("boilerplate", F.lit(1)).withColumn("row", F.lit("x")).withColumn("kept", F.lit(None))
    result = line_spread.without_boilerplate(table)
    assert result.columns == [*table.columns, "n_removed"]
    out = {r.doc_id: r for r in result.collect()}
    assert len(out) == len(texts)
    assert out[5].text == "own text of page 5 and more\nrare 5" and out[5].n_removed == 1
    assert out[130].text == "" and out[130].n_removed == 1
    assert [out[132 + k].text for k in range(len(ODD_TEXTS))] == ODD_TEXTS


def test_boilerplate_goes_from_short_pages_and_copied_documents_stay(documents):
    """Texts are made up for the test."""
    rng = random.Random(3)
    say = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    footer = say(40)
    short = [f"{say(6)}\n{footer}" for _ in range(24)]
    story = [say(30) for _ in range(6)]
    copies = ["\n".join(story)] * 12
    near = [[say(30) for _ in range(3)]] * 24
    near = ["\n".join([*x[:2], x[2].replace(x[2].split()[k], "changed")]) for k, x in enumerate(near)]
    edited = [story.copy() for _ in range(60)]
    for k, lines in enumerate(edited):
        lines[k % 6] = lines[k % 6].replace(lines[k % 6].split()[k % 30], f"edit{k}")
    texts = short + copies + near + ["\n".join(lines) for lines in edited]
    out = {r.doc_id: r for r in line_spread.without_boilerplate(documents(texts, [f"s{k}" for k in range(12)])).collect()}
    assert [(out[k].text, out[k].n_removed) for k in range(24)] == [(t.split("\n")[0], 1) for t in short]
    assert [(out[k].text, out[k].n_removed) for k in range(24, len(texts))] == [(t, 0) for t in texts[24:]]


def test_replaced_words_do_not_hide_a_benchmark_item(spark, documents):
    item = [f"q{k}" for k in range(40)]
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    noise = [f"n{k}" for k in range(50)]
    texts = [" ".join(noise + item), " ".join(changed + noise), " ".join(noise + item[:9] + noise), " ".join(noise),
             " ".join(item[5:30]).upper(), *ODD_TEXTS]
    items = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None), (10, "")], "item_id long, text string")
    found = contamination.benchmark_overlaps(documents(texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (1, 7), (4, 7)]
    assert 50 <= {r.doc_id: r.doc_word for r in found}[0] < 50 + contamination.STRIDE
    assert contamination.benchmark_overlaps(documents([]), items).count() == 0


def test_passages_from_anywhere_in_a_benchmark_item_are_found(spark, documents):
    item, noise = [f"q{k}" for k in range(40)], [f"n{k}" for k in range(30)]
    parts = [(k, n) for n in (11, 13, 15) for k in range(41 - n)]
    texts = [" ".join(before + item[k:k + n] + noise) for k, n in parts for before in ([], noise)]
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.doc_word, r.n_compared, r.n_equal) for r in contamination.benchmark_overlaps(documents(texts), items).collect()}
    assert found == {2 * i + j: (30 * j, n, n) for i, (_, n) in enumerate(parts) for j in (0, 1)}


def test_short_benchmark_items_are_found_whichever_fifth_is_replaced(spark, documents):
    noise, texts, want = [f"n{k}" for k in range(21)], [], set()
    for n, replaced in ((8, 1), (10, 2), (15, 3)):
        for gone in combinations(range(n), replaced):
            want.add((len(texts), n))
            texts.append(" ".join(noise + ["other" if k in gone else f"q{n}x{k}" for k in range(n)] + noise))
    items = spark.createDataFrame([(n, " ".join(f"q{n}x{k}" for k in range(n))) for n in (8, 10, 15)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.benchmark_overlaps(documents(texts), items).collect()} == want


def test_passages_are_reported_whole_and_equal_a_search_of_all_stretches(spark, documents):
    """Texts are made up for the test: copies of long items with words replaced at random."""
    rng = random.Random(11)
    items = {k: [f"q{k}x{j}" for j in range(n)] for k, n in enumerate((40, 90, 300))}
    texts, want = [], {}
    for k, item in items.items():
        for share in (0, 0.05, 0.15, 0.3):
            copy = [w if rng.random() >= share else "other" for w in item]
            same = [a == b for a, b in zip(copy, item)]
            stretches = [(sum(same[i:j]), -i, j - i) for i in range(len(same)) for j in range(i + 11, len(same) + 1)
                         if same[i] and same[j - 1] and sum(same[i:j]) >= max(11, 0.8 * (j - i))]
            if stretches:
                n_equal, before, n = max(stretches)
                want[len(texts), k] = (3 - before, n, n_equal)
            texts.append(" ".join(["own", "words", "first", *copy, "and", "last"]))
    table = spark.createDataFrame([(k, " ".join(item)) for k, item in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.doc_word, r.n_compared, r.n_equal)
           for r in contamination.benchmark_overlaps(documents(texts), table).collect()}
    assert got == want and want[0, 0] == (3, 40, 40)


def test_benchmark_items_of_few_words_match_whole(spark, documents):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name a prime"), (3, "one"), (3, "one")],
                                  "item_id long, text string")
    texts = ["Quiz: what is the capital of france? Paris", "what is the capital of Spain?", "name a prime", "name a prime now",
             "One\n", "one of many", *ODD_TEXTS]
    found = contamination.benchmark_overlaps(documents(texts), items).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 1, 6, 6), (2, 2, 0, 3, 3), (4, 3, 0, 1, 1)]
