"""Token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.llm.tokenizing import Remembered, special_strings, tokenizer_text

TOKEN_LIMIT = 512
VOCABULARY = "byte_bpe_50k.json"
#: A blank before something else than white space: what follows never shares a token with what precedes.
WORD_START = re.compile(r" (?=\S)")
ODD_BLANK = re.compile(r" (?=\s|$)")


def whole_tokens(tokenizer) -> frozenset[str]:
    """Vocabulary strings that, encoded alone, come back as the one token they are.

    A pre-token found here counts as one without any merging.  Strings that
    the merge rules build differently are left out.
    """
    model = tokenizer.model
    return frozenset(s for s, i in tokenizer.get_vocab(with_added_tokens=False).items()
                     if [t.id for t in model.tokenize(s)] == [i])


@lru_cache(maxsize=2)
def text_counter(tokenizer_json: str, whole: frozenset[str]):
    """A function from a text to its token count; kept by the worker from task to task."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    merge, split = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
    special = special_strings(tokenizer_json)

    def count(piece: str) -> int:
        return sum(1 if p in whole else len(merge(p)) for p, _ in split(piece))

    after_blank = Remembered(lambda word: count(" " + word))

    def tokens(text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = WORD_START.split(text) if ODD_BLANK.search(text) else text.split(" ")
        return count(first) + sum(map(after_blank.__getitem__, words))

    return tokens


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every whole text: id, n_bytes, n_tokens.

    Texts are cut at blanks before words, where no token can cross.  Each word
    is looked up among the words already counted, its pre-tokens among the
    whole tokens, and only what is left goes through the merge rules.  A text
    that holds a special token's string is encoded as a whole, as the library
    treats that string by default.  Null and empty texts have 0 bytes and 0
    tokens; repeated rows are counted each; other columns are ignored.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        (tokenizer_json, whole_tokens(Tokenizer.from_str(tokenizer_json))))  # bounded by the vocabulary
    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = text_counter(*shared.value)
        for batch in batches:
            texts = batch.column(1)
            n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            n_tokens = pa.array([tokens(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, n_tokens], ["id", "n_bytes", "n_tokens"])

    kind = narrow.schema["id"].dataType.simpleString()
    return (narrow.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_col))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs, tokenizer_text(VOCABULARY)).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
