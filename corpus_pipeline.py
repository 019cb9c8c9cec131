"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before kept and returns those
that it keeps, in the columns of the documents table; the last returns the
pieces of documents and their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.contamination import benchmark_overlaps
from tablefeed.llm.line_spread import without_boilerplate
from tablefeed.llm.ngram_join import similar_documents
from tablefeed.llm.packing import VOCABULARY, pack_pieces, token_pieces
from tablefeed.llm.quality import THRESHOLD, score_quality, train_quality
from tablefeed.llm.storage import saved
from tablefeed.llm.tokenizing import tokenizer_text
from tablefeed.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).where(F.col("score") >= THRESHOLD).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines out that many sites have; every document stays."""
    cleaned = without_boilerplate(docs).drop("n_removed")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    others = saved(similar_documents(docs).where("component_id <> doc_id").select("doc_id"))
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(saved(leaks.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_text(VOCABULARY)))


STAGES = [
    ("quality", keep_good),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_similar),
    ("contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
