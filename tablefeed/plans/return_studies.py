"""Studies of what moves returns: premia of common factors, and the days around a published statement."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.plans.prices import LISTING, PRICE_KEY, adjusted_close, load_current, market_returns, with_returns
from tablefeed.plans.research import with_statement
from tablefeed.sources.tables import read_table

FACTORS = ["size", "value", "momentum"]
MIN_LISTINGS = 10
#: Factors count as dependent when their correlations leave less than this of a direction.
LEAST_SPREAD = 1e-10
#: A listing reacts to a statement on its first trading day within so many days.
REACTION_DAYS = 7
#: Trading days looked at before and after that day.
AROUND = 10


def factor_exposures(spark: SparkSession, folder: str) -> DataFrame:
    """Per listing and month: size, value and momentum at its end, and the next month's return as ``outcome``."""
    current = load_current(spark, folder).withColumn("price", adjusted_close(F.col("prccd"), F.col("ajexdi")))
    last = F.max(F.struct("datadate", "price", "prccd")).alias("last")
    ends = (current.where("price IS NOT NULL").groupBy(*LISTING, F.trunc("datadate", "month").alias("month"))
            .agg(last).select(*LISTING, "month", "last.*"))

    def price(months: int, name: str) -> DataFrame:
        return ends.select(*LISTING, F.add_months("month", -months).alias("month"), F.col("price").alias(name))

    rows = ends
    for months, name in ((1, "next"), (-1, "before"), (-12, "year_before")):
        rows = rows.join(price(months, name), [*LISTING, "month"])
    rows = with_statement(rows, read_table(spark, folder, "fundamentals"))
    worth = F.col("prccd") * F.col("statement.csho")
    return rows.where(worth > 0).select(
        *LISTING, "month", F.ln(worth).alias("size"), (F.col("statement.ceq") / worth).alias("value"),
        (F.try_divide("before", "year_before") - 1).alias("momentum"),
        (F.try_divide("next", "price") - 1).alias("outcome")).dropna()


def monthly_premia(exposures: DataFrame) -> DataFrame:
    """Least-squares coefficients of each month's outcomes on the factors and a constant: month, factor, premium.

    A month is fitted from its covariances, which tasks sum up before anything
    is shuffled.  Months with few listings or dependent factors are left out.
    """
    names = [*FACTORS, "outcome"]
    pairs = [(x, y) for k, x in enumerate(names) for y in names[k:] if x != "outcome"]
    sums = (exposures.groupBy("month").agg(F.count("*").alias("n"), *[F.covar_pop(x, y).alias(f"{x}_{y}") for x, y in pairs])
            .where(F.col("n") >= MIN_LISTINGS).drop("n"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for r in rows.to_dict("records"):
                both = np.array([[r.get(f"{x}_{y}", r.get(f"{y}_{x}")) for y in FACTORS] for x in FACTORS])
                scale = np.sqrt(np.diag(both))
                if not scale.all() or np.linalg.eigvalsh(both / np.outer(scale, scale))[0] < LEAST_SPREAD:
                    continue
                found = np.linalg.solve(both / np.outer(scale, scale), np.array([r[f"{x}_outcome"] for x in FACTORS]) / scale)
                out += [(r["month"], x, p) for x, p in zip(FACTORS, found / scale)]
            yield pd.DataFrame(out, columns=["month", "factor", "premium"])

    return sums.mapInPandas(solve, "month date, factor string, premium double")


def factor_premia(spark: SparkSession, folder: str) -> DataFrame:
    """Average monthly premium of size, value and momentum, with t-statistics."""
    premia = monthly_premia(factor_exposures(spark, folder)).groupBy("factor").agg(
        F.count("*").alias("n_months"), F.avg("premium").alias("mean_premium"), F.stddev_samp("premium").alias("spread"))
    t_stat = F.try_divide(F.col("mean_premium") * F.sqrt("n_months"), F.col("spread"))
    factors = spark.createDataFrame([(x,) for x in FACTORS], "factor string")
    return factors.join(premia, "factor", "left").select(
        "factor", F.coalesce("n_months", F.lit(0)).alias("n_months"), "mean_premium", t_stat.alias("t_stat"))


def statement_news(fundamentals: DataFrame) -> DataFrame:
    """First published statements with more or less income than the one before: gvkey, told, direction."""
    first = F.min(F.struct("upd", F.col("ni").isNull().alias("_none"), (-F.col("ni")).alias("_less"), "ni")).alias("first")
    told = (fundamentals.where("indfmt = 'INDL' AND consol = 'C' AND gvkey IS NOT NULL").groupBy("gvkey", "datadate")
            .agg(first).select("gvkey", "datadate", F.to_date("first.upd").alias("told"), "first.ni"))
    before = F.lag("ni").over(Window.partitionBy("gvkey").orderBy("datadate"))
    direction: Column = F.when(F.col("ni") > before, "up").when(F.col("ni") < before, "down")
    return told.withColumn("direction", direction).where("direction IS NOT NULL")


def statement_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Mean return against the market on each day around a statement, for higher and for lower income.

    Every listing's trading days are numbered.  A statement meets the few days
    on which it can be answered by an equality join, and its surroundings are
    found by number, so no join spans a listing's history.
    """
    day = Window.partitionBy(*LISTING).orderBy("datadate")
    returns = with_returns(load_current(spark, folder)).select(*PRICE_KEY, "ret", F.row_number().over(day).alias("at"))
    news = statement_news(read_table(spark, folder, "fundamentals")).select(
        "gvkey", F.col("datadate").alias("fiscal"), "direction",
        F.explode(F.sequence(F.date_add("told", 1), F.date_add("told", REACTION_DAYS))).alias("datadate"))
    events = (news.join(returns.select(*PRICE_KEY, "at"), ["gvkey", "datadate"])
              .groupBy(*LISTING, "fiscal", "direction").agg(F.min("at").alias("event")))
    around = events.select(*LISTING, "direction", "event", F.explode(F.sequence(F.lit(-AROUND), F.lit(AROUND))).alias("day_offset"))
    around = around.withColumn("at", F.col("event") + F.col("day_offset"))
    moves = (around.join(returns, [*LISTING, "at"]).where("ret IS NOT NULL")
             .join(market_returns(returns).select("datadate", "ew_return"), "datadate"))
    means = moves.groupBy("direction", "day_offset").agg(
        F.count("*").alias("n_returns"), F.avg(F.col("ret") - F.col("ew_return")).alias("mean_abnormal"))
    so_far = Window.partitionBy("direction").orderBy("day_offset")
    return means.withColumn("cum_abnormal", F.sum("mean_abnormal").over(so_far))
