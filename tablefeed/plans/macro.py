"""Jobs over the macro series and their vintages (revisions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.operators.latest import earliest_per_key, latest_per_key
from tablefeed.operators.ordinal import ordinal
from tablefeed.sources.tables import read_table

OBS = ["series_id", "obs_date"]
VINTAGE_ORDER = ["realtime_start", "loaded_at", "value"]
# Series sampled on the first of each month, and series observed daily.
MONTHLY_SERIES = ["CSENT", "IPIDX", "UNRATE_X", "CPIX", "HSTARTS", "RETSLS", "PMIX", "M2X"]
DAILY_SERIES = ["TB3X", "T10X", "FXCAD"]


def macro(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "macro_series")


def latest_vintage(series: DataFrame) -> DataFrame:
    """Newest vintage of every observation (later load, then larger value, break ties)."""
    return latest_per_key(series, OBS, VINTAGE_ORDER)


def macro_latest_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Latest known value of every macro observation."""
    return latest_vintage(macro(spark, folder)).select("series_id", "obs_date", "value", "realtime_start")


def macro_asof_snapshot(spark: SparkSession, folder: str, as_of: str = "2020-06-30") -> DataFrame:
    """What the series showed on ``as_of``: only vintages known by then count."""
    known = macro(spark, folder).where(F.col("realtime_start") <= F.lit(as_of).cast("date"))
    return latest_vintage(known).select("series_id", "obs_date", "value", "realtime_start")


def macro_revision_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: observations, revised observations and mean absolute revision."""
    series = macro(spark, folder)
    first = earliest_per_key(series, OBS, VINTAGE_ORDER).select(*OBS, F.col("value").alias("first_value"))
    last = latest_vintage(series).select(*OBS, F.col("value").alias("last_value"))
    vintages = series.groupBy(*OBS).agg(F.count_distinct("realtime_start").alias("n_vintages"))
    per_obs = vintages.join(first, OBS).join(last, OBS)
    revised = F.col("n_vintages") >= 2
    change = F.when(revised & F.col("first_value").isNotNull() & F.col("last_value").isNotNull(),
                    F.abs(F.col("last_value") - F.col("first_value")))
    return per_obs.groupBy("series_id").agg(
        F.count("*").cast("bigint").alias("n_obs"),
        F.count_if(revised).cast("bigint").alias("n_revised"),
        F.avg(change).alias("mean_abs_revision"))


def monthly_values(latest: DataFrame) -> DataFrame:
    """(month, series_id, value): first-of-month value or the month's daily mean."""
    rows = latest.withColumn("month", F.trunc("obs_date", "month"))
    monthly = F.col("series_id").isin(*MONTHLY_SERIES)
    value = F.when(monthly, F.max(F.when(F.col("obs_date") == F.col("month"), F.col("value")))) \
        .otherwise(F.avg("value"))
    return rows.groupBy("month", "series_id").agg(value.alias("value"))


def monthly_panel(latest: DataFrame) -> DataFrame:
    """Wide panel: one row per month between the first and last observed month."""
    values = monthly_values(latest.where(F.col("series_id").isin(*MONTHLY_SERIES, *DAILY_SERIES)))
    series = MONTHLY_SERIES + DAILY_SERIES
    wide = values.groupBy("month").pivot("series_id", series).agg(F.first("value"))
    span = latest.agg(F.min(F.trunc("obs_date", "month")).alias("lo"), F.max(F.trunc("obs_date", "month")).alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return months.join(wide, "month", "left").select(
        "month", *[F.col(s).alias(s.lower()) for s in series])


def macro_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly research panel of every macro series (daily series averaged)."""
    return monthly_panel(latest_vintage(macro(spark, folder)))


def date_window(spark: SparkSession, folder: str, series_id: str = "CSENT",
                start: str = "2020-01-01", end: str = "2021-12-31") -> DataFrame:
    """One series' rows between two dates inclusive, numbered in date order."""
    rows = macro(spark, folder).where(
        (F.col("series_id") == series_id)
        & F.col("obs_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    out = ordinal(rows, F.col("obs_date"), [F.col("realtime_start"), F.col("value").asc_nulls_first()])
    return out.select("ord", "obs_date", "value", "realtime_start")


def sentiment_changes(latest: DataFrame) -> DataFrame:
    """Month-over-month change of consumer sentiment (series CSENT)."""
    cs = latest.where((F.col("series_id") == "CSENT") & (F.col("obs_date") == F.trunc("obs_date", "month"))) \
        .select(F.col("obs_date").alias("month"), "value")
    prev = cs.select(F.add_months("month", 1).alias("month"), F.col("value").alias("prev"))
    return (cs.join(prev, "month").where(F.col("value").isNotNull() & F.col("prev").isNotNull())
            .select("month", (F.col("value") - F.col("prev")).alias("d_sent")))


def month_window(col: str = "month") -> Window:
    return Window.orderBy(col)
