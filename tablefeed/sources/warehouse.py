"""Writing catalog tables: create-or-append, by-name appends and safe replaces.

Tables are Parquet tables whose data lives in a versioned folder below the
warehouse root, ``<warehouse>/<db>.db/_versions/<table>/v-<id>``, outside the
folder of any managed table (dropping a managed table deletes its folder).  A replace writes a
complete new version and only then points the table at it, so a failed
write leaves the old rows in place; old versions stay on disk for readers
that still use them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.operators.convert import align_by_name
from tablefeed.session import warehouse_root


def split_name(name: str) -> tuple[str, str]:
    parts = name.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else ("default", parts[0])


def quoted(name: str) -> str:
    db, table = split_name(name)
    return f"`{db}`.`{table}`"


def ensure_database(spark: SparkSession, name: str) -> None:
    """Create the table's database if it is absent."""
    db, _ = split_name(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def new_version_path(spark: SparkSession, name: str) -> str:
    db, table = split_name(name)
    return f"{warehouse_root(spark)}/{db}.db/_versions/{table}/v-{uuid.uuid4().hex[:12]}"


def _point_table(spark: SparkSession, name: str, path: str, partition_by: list[str] | None = None,
                 schema: T.StructType | None = None) -> None:
    """Make ``name`` read the files at ``path``; with unchanged columns it is never missing meanwhile.

    ``schema`` saves looking into the files for their columns.
    """
    if (not partition_by and spark.catalog.tableExists(name)
            and spark.table(name).schema.simpleString() == (schema or spark.read.parquet(path).schema).simpleString()
            and not any(c.isPartition for c in spark.catalog.listColumns(name))):
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
        return
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {quoted(name)}")


def write_version(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new version of table ``name`` and make it current."""
    ensure_database(spark, name)
    path = new_version_path(spark, name)
    writer = df.write.mode("errorifexists").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    _point_table(spark, name, path, partition_by)


def append_by_name(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by name.

    Missing columns are stored as null and an unknown column is an error.
    ``insertInto`` is positional, so the rows are aligned to the table first.
    """
    schema: T.StructType = spark.table(name).schema
    align_by_name(df, schema).write.insertInto(name)


def create_or_append(spark: SparkSession, df: DataFrame, name: str,
                     partition_by: list[str] | None = None) -> None:
    """Create the database and table on first use, else append by column name."""
    if table_exists(spark, name):
        append_by_name(spark, df, name)
    else:
        write_version(spark, df, name, partition_by)


def replace_table(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Replace a table's rows and schema once the new rows are completely written.

    The swap (drop the old definition, define the table over the new folder)
    is not atomic and assumes a single writer.
    """
    write_version(spark, df, name)


def replace_tables(spark: SparkSession, df: DataFrame, by: str, names: dict[str, str]) -> None:
    """Replace many tables of equal columns in one write: the rows whose text ``by`` is a key of ``names``.

    The column ``by`` itself is not stored.  A key without rows gives an empty
    table.  No table changes before all of them are written.
    """
    first = next(iter(names.values()))
    ensure_database(spark, first)
    path = new_version_path(spark, first)
    df.withColumn(by, F.sha1(by)).write.mode("errorifexists").partitionBy(by).parquet(path)
    schema = df.drop(by).schema
    for key, name in names.items():
        part = f"{path}/{by}={hashlib.sha1(key.encode('utf-8')).hexdigest()}"
        _point_table(spark, name, part, schema=schema)


def fresh_table_name(base: str) -> str:
    """A table name unique to this run, for results that must not collide."""
    return f"{base}_{uuid.uuid4().hex[:10]}"
