"""Forecasts: next-day trading volume per listing, monthly consumer sentiment.

The target is ``y = ln(1 + cshtrd)`` of a current price row.  Features come
only from the listing's earlier rows with a known volume: the mean of its
last 20 and last 5 values of ``y`` and its last value.  A linear model with
Huber loss (robust to volume bursts) is fitted with Spark ML on targets
dated before the forecast month, then scores every target of that month.
Features are per-listing windows over at most one row per trading day;
fitting is Spark ML's distributed optimiser.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.plans.macro import latest_vintage, monthly_panel
from tablefeed.plans.prices import LISTING, load_current, market_returns, returns_table
from tablefeed.sources.tables import read_table

FEATURES = ["mean20", "mean5", "last"]
MIN_HISTORY = 20


def volume_features(current: DataFrame) -> DataFrame:
    """Per current row with a known volume: ``y`` and features from earlier rows only."""
    known = current.where(F.col("cshtrd").isNotNull() & (F.col("cshtrd") > -1)).select(
        *LISTING, "datadate", F.log1p("cshtrd").alias("y"))
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    return known.select(
        *LISTING, "datadate", "y",
        F.avg("y").over(w.rowsBetween(-MIN_HISTORY, -1)).alias("mean20"),
        F.avg("y").over(w.rowsBetween(-5, -1)).alias("mean5"),
        F.lag("y").over(w).alias("last"),
        F.count("y").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("n_prior"))


def volume_forecast_for(current: DataFrame, month_start: dt.date) -> DataFrame:
    """Forecasts for every target in the month starting ``month_start``."""
    month_end = (month_start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    feats = volume_features(current).where(F.col("n_prior") >= MIN_HISTORY)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(feats.where(F.col("datadate") < F.lit(month_start)))
    model = LinearRegression(featuresCol="features", labelCol="y", loss="huber", maxIter=50,
                             regParam=0.0).fit(train)
    test = assembler.transform(feats.where((F.col("datadate") >= F.lit(month_start))
                                           & (F.col("datadate") < F.lit(month_end))))
    return model.transform(test).select(*LISTING, "datadate", F.col("y").alias("actual"),
                                        F.col("prediction").alias("predicted"))


def volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-day volume forecasts for June 2025, fitted on the history before it."""
    return volume_forecast_for(load_current(spark, folder), dt.date(2025, 6, 1))


def sentiment_features(panel: DataFrame, market: DataFrame) -> DataFrame:
    """Per month: consumer sentiment ``actual``, its last value and earlier change, market returns.

    ``panel`` has ``month`` and ``csent``; ``market`` has ``month`` and ``mret``.
    Only sentiment of earlier months and market returns up to the month are used.
    """
    cs = panel.select("month", F.col("csent").alias("actual"))
    lag1 = cs.select(F.add_months("month", 1).alias("month"), F.col("actual").alias("lag1"))
    lag2 = cs.select(F.add_months("month", 2).alias("month"), F.col("actual").alias("lag2"))
    mprev = market.select(F.add_months("month", 1).alias("month"), F.col("mret").alias("mret_prev"))
    joined = (cs.join(lag1, "month", "left").join(lag2, "month", "left")
              .join(market.select("month", "mret"), "month", "left").join(mprev, "month", "left"))
    return joined.select(
        "month", "actual", "lag1",
        F.coalesce(F.col("lag1") - F.col("lag2"), F.lit(0.0)).alias("dlag"),
        F.coalesce("mret", F.lit(0.0)).alias("mret"),
        F.coalesce("mret_prev", F.lit(0.0)).alias("mret_prev"))


def sentiment_nowcast_for(panel: DataFrame, market: DataFrame, fit_before: dt.date, start: dt.date,
                          end: dt.date) -> DataFrame:
    """Forecasts of monthly sentiment: last value plus a fitted change (Huber linear model)."""
    feats = (sentiment_features(panel, market)
             .where(F.col("actual").isNotNull() & F.col("lag1").isNotNull())
             .withColumn("change", F.col("actual") - F.col("lag1")))
    assembler = VectorAssembler(inputCols=["dlag", "mret", "mret_prev"], outputCol="features")
    train = assembler.transform(feats.where(F.col("month") < F.lit(fit_before)))
    model = LinearRegression(featuresCol="features", labelCol="change", loss="huber", maxIter=50).fit(train)
    test = assembler.transform(feats.where(F.col("month").between(F.lit(start), F.lit(end))))
    return model.transform(test).select(
        "month", "actual", (F.col("lag1") + F.col("prediction")).alias("predicted"))


def sentiment_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly consumer sentiment forecasts 2015-01 to 2025-06, fitted on earlier months."""
    panel = monthly_panel(latest_vintage(read_table(spark, folder, "macro_series")))
    mkt = market_returns(returns_table(spark, folder)).withColumn("month", F.trunc("datadate", "month"))
    monthly = mkt.groupBy("month").agg((F.product(F.lit(1.0) + F.col("ew_return")) - 1).alias("mret"))
    return sentiment_nowcast_for(panel, monthly, dt.date(2015, 1, 1), dt.date(2015, 1, 1), dt.date(2025, 6, 1))
