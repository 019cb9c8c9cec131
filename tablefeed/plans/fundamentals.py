"""Jobs over annual statements (fundamentals) and their restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefeed.operators.incremental import check_keys, upsert_table
from tablefeed.operators.latest import latest_per_key
from tablefeed.sources.tables import read_table

STATEMENT = ["gvkey", "datadate", "indfmt", "consol"]
VERSION_ORDER = ["upd", "sale", "at"]


def latest_statements(fundamentals: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Latest published version per statement key (ties: larger sale, then at)."""
    return latest_per_key(fundamentals, keys or STATEMENT, VERSION_ORDER)


def fundamentals_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest version of each annual statement, restatements and repeats dropped."""
    return latest_statements(read_table(spark, folder, "fundamentals"))


def sales_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year sales growth per firm from consolidated industrial statements."""
    latest = latest_statements(read_table(spark, folder, "fundamentals")).where(
        (F.col("indfmt") == "INDL") & (F.col("consol") == "C"))
    per_year = latest.groupBy("gvkey", "fyear").agg(F.max_by("sale", "datadate").alias("sale"))
    prev = per_year.select("gvkey", (F.col("fyear") + 1).alias("fyear"), F.col("sale").alias("_prev"))
    growth = F.when(F.col("_prev") != 0, F.col("sale") / F.col("_prev") - 1)
    return per_year.join(prev, ["gvkey", "fyear"], "left").select(
        "gvkey", F.col("fyear").cast("int"), "sale", growth.alias("growth"))


def upsert_statements(target: DataFrame, batch: DataFrame, unique_key: list[str]) -> DataFrame:
    """Whole table after upserting a batch: per key the batch's latest version replaces
    every stored row; keys absent from the batch keep their rows, repeats included."""
    unique_key = check_keys(unique_key)
    chosen = latest_per_key(batch, unique_key, VERSION_ORDER)
    staged = chosen.withColumns({"seq": F.lit(0), "row_no": F.lit(0)})
    return upsert_table(staged, target, unique_key)
