"""Exchanging tables with an external relational database over JDBC.

Reads fetch ``fetch_size`` rows per round trip (50,000 by default; 0 or
None lets the driver read at once) and, given a numeric split column with
bounds, read ``partitions`` ranges in parallel.  Writes create the table
if absent with declared column types -- text widths measured on the data
itself -- and insert from ``writers`` parallel connections.  A replace
uses Spark's JDBC overwrite, which drops and recreates the table before
inserting; it is not an atomic swap.  Connection settings (URL, user,
password, driver) come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablefeed.plans.firms import string_widths_of

DEFAULT_FETCH = 50_000
DEFAULT_WRITERS = 8
SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INT", T.DateType: "DATE", T.DoubleType: "DOUBLE PRECISION",
             T.BooleanType: "BOOLEAN", T.TimestampNTZType: "TIMESTAMP", T.TimestampType: "TIMESTAMP"}


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              fetch_size: int | None = DEFAULT_FETCH, split_column: str | None = None,
              bounds: tuple[int, int] | None = None, partitions: int = DEFAULT_WRITERS,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A table or query of the external database as one distributed DataFrame."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if fetch_size:
        reader = reader.option("fetchsize", fetch_size)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if split_column and bounds:
        reader = (reader.option("partitionColumn", split_column).option("lowerBound", bounds[0])
                  .option("upperBound", bounds[1]).option("numPartitions", partitions))
    return reader.load()


def column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` text: fixed SQL types, text columns sized by their longest value."""
    widths = {r["column_name"]: r["sql_type"] for r in string_widths_of(df).collect()}
    parts = []
    for f in df.schema.fields:
        sql = widths.get(f.name) or SQL_TYPES.get(type(f.dataType))
        if sql:
            parts.append(f"{f.name} {sql}")
    return ", ".join(parts)


def write_jdbc(df: DataFrame, url: str, table: str, replace: bool = False, writers: int = DEFAULT_WRITERS,
               batch_size: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Create ``table`` if absent with declared types and insert every row of ``df``."""
    mode = "overwrite" if replace else "append"
    (df.repartition(writers).write.format("jdbc").mode(mode)
     .option("url", url).option("dbtable", table).options(**(properties or {}))
     .option("createTableColumnTypes", column_types(df))
     .option("batchsize", batch_size).option("numPartitions", writers)
     .save())
