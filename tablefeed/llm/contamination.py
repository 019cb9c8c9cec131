"""Benchmark passages inside training documents, also with words replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.storage import saved

#: Word positions of a window that a seed looks at.  Between them they ignore so many patterns of
#: positions that an item with a fifth of its words replaced still has a seed in common with the original.
SEEDS = ((0, 1, 3, 6, 7), (2, 3, 4, 5, 7), (0, 1, 2, 4, 6), (0, 1, 4, 5, 7), (0, 1, 2, 3, 4))
SPAN = 8
#: Documents are seeded at every word, as benchmark items are.
STRIDE = 1
#: This share of a passage's words must be equal in place, and so many of them; of shorter texts, this share of the text.
EQUAL = 0.8
LEAST_EQUAL = 11
#: Shorter items must be equal as a whole.  Up to so many words stand in prose by chance: such an item must be all that a document says.
CHANCE_WORDS = 3
#: Rows that are sent to every task, if there are no more; more are joined by shuffling.
SENT_ROWS = 250_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-cased words; an empty array without any."""
    words = F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def window_seeds(texts: DataFrame, key: str, stride: int) -> DataFrame:
    """(key, at, seed) for every seed of each ``stride``-th window of ``texts (key, words)``."""
    last = F.size("words") - SPAN
    starts = F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(stride))).otherwise(F.array().cast("array<int>"))
    seeds = F.array(*[F.xxhash64(F.lit(k), *[F.get("words", F.col("at") + p) for p in seed]) for k, seed in enumerate(SEEDS)])
    return texts.select(key, "words", F.explode(starts).alias("at")).select(key, "at", F.explode(seeds).alias("seed"))


def passage_from(same: Column, start: Column) -> Column:
    """Struct (n, equal, n_compared, n_equal): the last two tell the longest passage that begins at ``start`` of ``same``."""
    def longer(s: Column, x: Column) -> Column:
        n, equal = s["n"] + 1, s["equal"] + x.cast("int")
        better = x & (equal >= EQUAL * n)
        return F.struct(n.alias("n"), equal.alias("equal"), F.when(better, n).otherwise(s["n_compared"]).alias("n_compared"),
                        F.when(better, equal).otherwise(s["n_equal"]).alias("n_equal"))
    none = F.struct(*[F.lit(0).alias(c) for c in ("n", "equal", "n_compared", "n_equal")])
    return F.aggregate(F.slice(same, start + 1, F.size(same)), none, longer)


def sent_if_small(rows: DataFrame) -> DataFrame:
    """The rows, to be sent to every task if they are few."""
    rows = saved(rows)
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows


def short_items_held(words: DataFrame, items: DataFrame) -> DataFrame:
    """Where each of the short ``items (item_id, words)`` first stands whole in ``words (doc_id, words)``."""
    def hashed(at: Column, n: int) -> Column:
        return F.xxhash64(F.lit(n), *[F.get("words", at + k) for k in range(n)])

    def windows(n: int) -> Column:
        fits = F.size("words") >= n if n > CHANCE_WORDS else F.size("words") == n
        starts = F.when(fits, F.sequence(F.lit(0), F.size("words") - n)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.struct(at.alias("at"), hashed(at, n).alias("phrase")))

    sizes = [r["n"] for r in items.select(F.size("words").alias("n")).distinct().orderBy("n").collect()]
    if not sizes:
        return words.sparkSession.createDataFrame([], f"doc_id {words.schema['doc_id'].dataType.simpleString()}, "
                                                  f"item_id {items.schema['item_id'].dataType.simpleString()}, "
                                                  "doc_word int, n_compared int, n_equal int")
    phrase = F.coalesce(*[F.when(F.size("words") == n, hashed(F.lit(0), n)) for n in sizes])
    phrases = sent_if_small(items.select("item_id", F.size("words").alias("n"), phrase.alias("phrase")))
    return (words.select("doc_id", F.inline(F.concat(*map(windows, sizes)))).join(phrases, "phrase")
            .groupBy("doc_id", "item_id").agg(F.min("at").alias("doc_word"), F.max("n").alias("n_compared"), F.max("n").alias("n_equal")))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item: doc_id, item_id, doc_word, n_compared, n_equal.

    A seed that a document and an item share lays one beside the other.  All
    words that both have there are compared, before the seed and after it.  A
    passage is a stretch with 11 equal words or more, which are 80 % of it, so
    replaced words are tolerated and chance phrases are not; of an item or
    document too short for that, 80 % must be equal.  Each document and item
    appear once, with their whole best passage (the first, of equals), which
    starts at word ``doc_word``.

    An item of 4 to 7 words matches where all its words stand in a row, and
    one of up to 3 words only a document that says nothing else.  Null and
    empty texts match nothing.  Repeated rows count once.  Other columns of
    either table are ignored.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = saved(items.select("item_id", "words", F.xxhash64("item_id", "words").alias("item")).distinct())
    short, items = items.where(F.size("words") < SPAN).select("item_id", "words"), items.where(F.size("words") >= SPAN)
    seeds = sent_if_small(window_seeds(items, "item", 1).withColumnRenamed("at", "item_at"))
    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    words = texts.select("doc_id", word_hashes(F.col("text")).alias("words"))
    hits = (window_seeds(words, "doc_id", STRIDE).join(seeds, "seed")
            .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = sent_if_small(hits)
    begin, item_begin = F.greatest("shift", F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    both = F.least(F.size("words") - begin, F.size("item_words") - item_begin)
    same = F.zip_with(F.slice("words", begin + 1, F.greatest(both, F.lit(0))),
                      F.slice("item_words", item_begin + 1, F.greatest(both, F.lit(0))), lambda x, y: x == y)
    starts = F.filter(F.sequence(F.lit(0), F.size("same")), lambda at: F.get("same", at) & ~F.coalesce(F.get("same", at - 1), F.lit(False)))
    needed = F.least(F.lit(LEAST_EQUAL), F.ceil(EQUAL * F.least(F.size("words"), F.size("item_words"))))
    best = F.max(F.struct("n_equal", (-F.col("doc_word")).alias("before"), "n_compared")).alias("best")
    long = (texts.join(hits, "doc_id").select("doc_id", "item", "shift", word_hashes(F.col("text")).alias("words"))
            .join(items.withColumnRenamed("words", "item_words"), "item")
            .select("doc_id", "item_id", begin.alias("begin"), needed.alias("needed"), same.alias("same"))
            .select("doc_id", "item_id", "begin", "needed", "same", F.explode(starts).alias("start"))
            .select("doc_id", "item_id", "needed", (F.col("begin") + F.col("start")).alias("doc_word"),
                    passage_from(F.col("same"), F.col("start")).alias("p"))
            .select("doc_id", "item_id", "needed", "doc_word", "p.n_compared", "p.n_equal").where("n_equal >= needed")
            .groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", (-F.col("best.before")).alias("doc_word"), "best.n_compared", "best.n_equal"))
    both_kinds = long.unionByName(short_items_held(words, short))
    best = F.max_by(F.struct("doc_word", "n_compared", "n_equal"), "n_equal").alias("best")
    return both_kinds.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item."""
    return benchmark_overlaps(spark.read.parquet(f"{folder}/documents.parquet"),
                              spark.read.parquet(f"{folder}/benchmark.parquet"))
