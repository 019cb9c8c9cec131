"""CSV files as a sink and back: the exchange format of bulk loads.

Files are comma separated, LF terminated UTF-8 with one header line.  Null
is the unquoted token ``\\N``; a field holding a separator, quote or line
break is quoted with inner quotes doubled.  Cells are written as they are
(no trimming), dates as ``yyyy-MM-dd`` and timestamps with microseconds,
so reading the files back with the table's schema restores the same rows.
Each task writes its own file, so the export scales with the partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablefeed.functions.cells import NULL_TOKEN

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files below ``path``, one per partition."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``export_csv`` back with the given schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
