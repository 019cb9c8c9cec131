"""Research jobs that combine prices with fundamentals or macro series.

Point-in-time lookups ("the value known on that day") are written as
equi-joins on calendar-bounded keys instead of range joins: a rate series
is expanded to one row per calendar day, and a firm's statement timeline to
the years each version was current, so the large price side joins on a key
and never fans out across a firm's whole history.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.cells import trim_cell
from tablefeed.plans.macro import latest_vintage, sentiment_changes
from tablefeed.plans.prices import LISTING, PRICE_KEY, load_current, market_returns, returns_table
from tablefeed.sources.tables import read_table


def daily_rates(rates: DataFrame, last_day) -> DataFrame:
    """Expand (obs_date, value) to one row per calendar day it is the latest value.

    The result has one row per day of the series' span, so it grows with
    the calendar, not with the price table; the planner decides from its
    measured size whether to broadcast it.
    """
    w = Window.orderBy("obs_date")
    spans = rates.select("obs_date", "value", F.lead("obs_date").over(w).alias("_next"))
    until = F.coalesce(F.date_sub("_next", 1), F.greatest(F.col("obs_date"), last_day))
    return spans.select(F.explode(F.sequence("obs_date", until)).alias("day"), "value")


def usd_converted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every current close in US dollars, using the CAD rate known on that day."""
    current = load_current(spark, folder)
    latest = latest_vintage(read_table(spark, folder, "macro_series"))
    fx = latest.where((F.col("series_id") == "FXCAD") & F.col("value").isNotNull()).select("obs_date", "value")
    last_day = current.agg(F.max("datadate").alias("_d")).first()["_d"]
    per_day = daily_rates(fx, F.lit(last_day).cast("date") if last_day else F.col("obs_date"))
    cur = F.upper(trim_cell("curcdd"))
    rows = current.select(*PRICE_KEY, "curcdd", "prccd", cur.alias("_ccy"))
    joined = rows.join(per_day.withColumnRenamed("day", "datadate"), "datadate", "left")
    fx_rate = F.when(F.col("_ccy") == "USD", F.lit(1.0)).when(F.col("_ccy") == "CAD", F.col("value"))
    return joined.select(*PRICE_KEY, "curcdd", fx_rate.alias("fx"), (F.col("prccd") / fx_rate).alias("close_usd"))


def statement_timeline(fundamentals: DataFrame) -> DataFrame:
    """Per firm, from each publication day on, the statement a reader would use.

    Among statements published so far the one with the latest fiscal date
    wins, then the latest publication, the larger share count and the larger
    equity.  The window runs per firm over its statements only.
    """
    stmts = (fundamentals.where((F.col("indfmt") == "INDL") & (F.col("consol") == "C") & F.col("csho").isNotNull())
             .select("gvkey", F.to_date("upd").alias("eff"),
                     F.struct(F.col("datadate").alias("fund_datadate"), "upd", "csho", "ceq").alias("s")))
    so_far = Window.partitionBy("gvkey").orderBy("eff").rangeBetween(Window.unboundedPreceding, 0)
    best = stmts.select("gvkey", "eff", F.max("s").over(so_far).alias("best")).distinct()
    nxt = Window.partitionBy("gvkey").orderBy("eff")
    return best.select("gvkey", "eff", F.lead("eff").over(nxt).alias("until"), "best")


def with_statement(rows: DataFrame, fundamentals: DataFrame) -> DataFrame:
    """Add ``statement``: what was known of the firm ``gvkey`` on ``datadate``, null before its first statement."""
    timeline = statement_timeline(fundamentals)
    last_year = F.year(F.coalesce(F.date_sub("until", 1), F.lit("9999-12-31").cast("date")))
    # One row per year each version is current in, capped at the last price year.
    max_year = rows.agg(F.max(F.year("datadate")).alias("y")).first()["y"] or 0
    by_year = timeline.select("*", F.explode(F.sequence(
        F.year("eff"), F.greatest(F.year("eff"), F.least(last_year, F.lit(max_year))))).alias("year"))
    cond = ((rows.gvkey == by_year.gvkey) & (F.year(rows.datadate) == by_year.year) & (by_year.eff <= rows.datadate)
            & (by_year.until.isNull() | (rows.datadate < by_year.until)))
    return rows.join(by_year, cond, "left").select(*[rows[c] for c in rows.columns], F.col("best").alias("statement"))


def market_cap_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Daily market value: close times shares outstanding of the statement known that day."""
    current = load_current(spark, folder).select(*PRICE_KEY, "prccd")
    return with_statement(current, read_table(spark, folder, "fundamentals")).select(
        *PRICE_KEY, "statement.fund_datadate", "statement.csho",
        (F.col("prccd") * F.col("statement.csho")).alias("mktcap"))


def fundamentals_without_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Firm-years with an industrial statement but no priced day in its twelve months."""
    fund = read_table(spark, folder, "fundamentals").where(F.col("indfmt") == "INDL")
    pairs = fund.groupBy("gvkey", "fyear").agg(F.max("datadate").alias("datadate"))
    start = F.date_add(F.add_months("datadate", -12), 1)
    months = pairs.select("gvkey", "fyear", "datadate", start.alias("start"),
                          F.explode(F.sequence(F.trunc(start, "month"), F.trunc("datadate", "month"),
                                               F.expr("INTERVAL 1 MONTH"))).alias("month"))
    priced = (read_table(spark, folder, "prices_daily")
              .where(F.col("prccd").isNotNull() & F.col("gvkey").isNotNull() & F.col("datadate").isNotNull())
              .select("gvkey", F.col("datadate").alias("pday"), F.trunc("datadate", "month").alias("month"))
              .distinct())
    cond = ((months.gvkey == priced.gvkey) & (months.month == priced.month)
            & (priced.pday >= months.start) & (priced.pday <= months.datadate))
    covered = months.join(priced, cond, "left_semi").select("gvkey", "fyear").distinct()
    return pairs.join(covered, ["gvkey", "fyear"], "left_anti").select(
        "gvkey", F.col("fyear").cast("int"), "datadate")


def sentiment_market_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly sentiment changes with same-month market returns."""
    sent = sentiment_changes(latest_vintage(read_table(spark, folder, "macro_series")))
    mkt = market_returns(returns_table(spark, folder)).withColumn("month", F.trunc("datadate", "month"))
    monthly = mkt.groupBy("month").agg((F.product(F.lit(1.0) + F.col("ew_return")) - 1).alias("mret"))
    both = sent.join(monthly, "month")
    stats = both.agg(F.count("*").alias("n_months"), F.corr("d_sent", "mret").alias("_c"),
                     F.var_pop("d_sent").alias("_vs"), F.var_pop("mret").alias("_vm"))
    ok = (F.col("n_months") >= 3) & (F.col("_vs") > 0) & (F.col("_vm") > 0)
    return stats.select(F.col("n_months").cast("bigint"), F.when(ok, F.col("_c")).alias("corr"))


PAIR_SCHEMA = T.StructType([
    T.StructField("gvkey_a", T.LongType()), T.StructField("iid_a", T.StringType()),
    T.StructField("gvkey_b", T.LongType()), T.StructField("iid_b", T.StringType()),
    T.StructField("n_days", T.LongType()), T.StructField("corr", T.DoubleType())])


def block_pair_correlations(top: int, min_days: int, width: int):
    """Grouped-map function: top pair correlations within one pair of listing blocks.

    Each input row is one listing of block ``bi`` or ``bj`` with its returns
    as parallel arrays of day numbers and values.  Pairwise-complete sums
    come from masked matrix products (a few small BLAS calls).  In group
    (i, i) all pairs inside block i are scored; in group (i, j) only pairs
    with one listing from each block, so every pair is scored exactly once.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["gvkey", "iid"]).reset_index(drop=True)
        k = len(pdf)
        x = np.full((k, width), np.nan)
        for row, (days, vals) in enumerate(zip(pdf["days"], pdf["vals"])):
            x[row, np.asarray(days, dtype=int)] = np.asarray(vals, dtype=float)
        m = (~np.isnan(x)).astype(float)
        z = np.nan_to_num(x)
        n = m @ m.T
        sa = z @ m.T
        saa = (z * z) @ m.T
        sab = z @ z.T
        with np.errstate(divide="ignore", invalid="ignore"):
            cov = sab - sa * sa.T / n
            va = saa - sa * sa / n
            vb = va.T
            corr = cov / np.sqrt(va * vb)
        a, b = np.triu_indices(k, k=1)
        blk = pdf["_blk"].to_numpy()
        same_group = bool(pdf["bi"].iloc[0] == pdf["bj"].iloc[0]) if k else True
        keep = (n[a, b] >= min_days) & (va[a, b] > 0) & (vb[a, b] > 0) & np.isfinite(corr[a, b])
        if not same_group:
            keep &= blk[a] != blk[b]
        a, b = a[keep], b[keep]
        out = pd.DataFrame({"gvkey_a": pdf["gvkey"].to_numpy()[a], "iid_a": pdf["iid"].to_numpy()[a],
                            "gvkey_b": pdf["gvkey"].to_numpy()[b], "iid_b": pdf["iid"].to_numpy()[b],
                            "n_days": n[a, b].astype("int64"), "corr": corr[a, b]})
        out = out.sort_values(["corr", "gvkey_a", "iid_a", "gvkey_b", "iid_b"],
                              ascending=[False, True, True, True, True])
        return out.head(top)
    return run


def return_correlation_top_pairs(spark: SparkSession, folder: str, year: int = 2024, top: int = 100,
                                 min_days: int = 200, block_size: int = 256) -> DataFrame:
    """The ``top`` most correlated listing pairs by daily returns in ``year``.

    Listings with enough returns are hashed into blocks; every pair of
    blocks is one group that holds only its two blocks (at most
    ``2 * block_size`` return vectors of one year's days), scores all their
    pairs with matrix products and keeps its own top ``top``.  The global
    top comes from those candidates, so no row per pair is ever shuffled.
    A listing with fewer than ``min_days`` returns cannot reach ``min_days``
    common days with anyone and is left out up front.
    """
    width = 367
    rets = returns_table(spark, folder).where(
        (F.year("datadate") == year) & F.col("ret").isNotNull()).select(*LISTING, "datadate", "ret")
    per_listing = rets.groupBy(*LISTING).agg(
        F.count("*").alias("_n"), F.collect_list(F.struct(F.dayofyear("datadate").alias("d"), "ret")).alias("_r"))
    eligible = per_listing.where(F.col("_n") >= min_days).cache()
    n_listings = eligible.count()
    blocks = max(1, math.ceil(n_listings / block_size))
    vectors = eligible.select(*LISTING, F.col("_r.d").alias("days"), F.col("_r.ret").alias("vals"),
                              F.pmod(F.xxhash64("gvkey", "iid"), F.lit(blocks)).alias("_blk"))
    spread = vectors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other")).select(
        *LISTING, "days", "vals", "_blk",
        F.least("_blk", "_other").alias("bi"), F.greatest("_blk", "_other").alias("bj"))
    cands = spread.groupBy("bi", "bj").applyInPandas(block_pair_correlations(top, min_days, width), PAIR_SCHEMA)
    best = cands.orderBy(F.desc("corr"), "gvkey_a", "iid_a", "gvkey_b", "iid_b").limit(top)
    w = Window.orderBy(F.desc("corr"), "gvkey_a", "iid_a", "gvkey_b", "iid_b")
    return best.select(F.row_number().over(w).cast("int").alias("rank"),
                       "gvkey_a", "iid_a", "gvkey_b", "iid_b", "n_days", "corr")
