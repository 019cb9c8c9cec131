import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """A function that makes a documents table of texts, with ids from 0, two more columns and odd rows."""
    def make(texts, sources=None):
        rows = [(k, t, (sources or ["a"])[k % len(sources or ["a"])], k, 1.5) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, id long, size double")
    return make


#: Texts that every operator must take: null, empty, blank, one word, repeated, very long, other scripts.
ODD_TEXTS = [None, "", "  \n\t ", "word", "word", "a b c d e f g h i j k l m n o p",
             "a b c d e f g h i j k l m n o p", "long " * 30000, "Ünï çödé 漢字 🙂\r\nline", "x  y \n z"]
