"""Cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablefeed.session import run_folder


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept where every executor can read them again.

    They are kept as a compressed table; a checkpoint stores plain rows, several times as large.
    """
    place = run_folder(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(place)
    return rows.sparkSession.read.schema(rows.schema).parquet(place)
