"""Reading the warehouse's stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Expose stored tables as temporary views under their own names."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def store_clustered(table: DataFrame, path: str, by: str, within: list[str]) -> None:
    """Store a table in files that each hold a range of ``by``, with their rows sorted by ``within``.

    A query on some values of ``by`` then reads few files, and one on the
    first column of ``within`` few pages of each.
    """
    table.repartitionByRange(by).sortWithinPartitions(*within).write.parquet(path)
