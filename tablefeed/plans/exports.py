"""Exporting stored tables as CSV files that a later bulk load restores exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablefeed.session import run_folder
from tablefeed.sources.csv_files import export_csv, read_csv_export
from tablefeed.sources.tables import read_table


def export_table(spark: SparkSession, folder: str, table: str, out: str) -> DataFrame:
    """Write stored table ``table`` as CSV below ``out``; returns the files read back typed."""
    df = read_table(spark, folder, table)
    export_csv(df, out)
    return read_csv_export(spark, out, df.schema)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """prices_daily exported to a fresh folder below the checkpoint root, read back."""
    return export_table(spark, folder, "prices_daily", run_folder(spark, "csv-export"))
