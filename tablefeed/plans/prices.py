"""Research jobs over the stored daily prices.

Most start from the *current* price table: one row per listing and day,
``(gvkey, iid, datadate)``, keeping the latest loaded version of repeated
and corrected rows.  Per-listing windows then run over at most one row per
trading day, so their partitions are bounded by the calendar, not by the
size of the table; a firm with many listings spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.operators.ordinal import ordinal
from tablefeed.sources.tables import read_table

PRICE_KEY = ["gvkey", "iid", "datadate"]
LISTING = ["gvkey", "iid"]


def current_prices(prices: DataFrame) -> DataFrame:
    """One row per (gvkey, iid, datadate): latest loaded_at, then larger prccd, then cshtrd.

    Rows are dealt out by listing and sorted by day, which is also what the
    windows over a listing's days need: they add neither a shuffle nor a sort.
    Only columns that are used later are read.
    """
    usable = prices.where(F.col("gvkey").isNotNull() & F.col("datadate").isNotNull())
    newest = Window.partitionBy(*PRICE_KEY).orderBy(F.desc("loaded_at"), F.desc("prccd"), F.desc("cshtrd"))
    return (usable.repartition(*LISTING).withColumn("_version", F.row_number().over(newest))
            .where("_version = 1").drop("_version"))


def load_current(spark: SparkSession, folder: str) -> DataFrame:
    return current_prices(read_table(spark, folder, "prices_daily"))


def adjusted_close(prccd: Column, ajexdi: Column) -> Column:
    """Split-adjusted close; null when either part is null or the factor is zero."""
    return F.when(prccd.isNotNull() & ajexdi.isNotNull() & (ajexdi != 0), prccd / ajexdi)


def with_returns(current: DataFrame) -> DataFrame:
    """Add ``adj_close`` and ``ret`` (against the listing's previous current row)."""
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    prev_c, prev_f = F.lag("prccd").over(w), F.lag("ajexdi").over(w)
    usable = ((F.col("prccd") != 0) & (F.col("ajexdi") != 0) & (prev_c != 0) & (prev_f != 0))
    ret = F.when(usable, (F.col("prccd") / F.col("ajexdi")) / (prev_c / prev_f) - 1)
    return current.withColumns({"adj_close": adjusted_close(F.col("prccd"), F.col("ajexdi")), "ret": ret})


def returns_table(spark: SparkSession, folder: str) -> DataFrame:
    return with_returns(load_current(spark, folder)).select(*PRICE_KEY, "adj_close", "ret")


def market_returns(returns: DataFrame) -> DataFrame:
    """Equal-weighted market return per date over the non-null listing returns."""
    return (returns.where(F.col("ret").isNotNull()).groupBy("datadate")
            .agg(F.count("ret").alias("n_listings"), F.avg("ret").alias("ew_return")))


# ---------------------------------------------------------------- jobs


def price_dedup_latest(spark: SparkSession, folder: str, output_table: str | None = "prices_current") -> DataFrame:
    """The clean price table, written as ``output_table`` and returned from it."""
    current = load_current(spark, folder)
    if not output_table:
        return current
    from tablefeed.sources.warehouse import replace_table
    replace_table(spark, current, output_table)
    return spark.table(output_table)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Price keys stored more than once: rows, distinct closes, exact repeats, load times."""
    prices = read_table(spark, folder, "prices_daily").where(
        F.col("gvkey").isNotNull() & F.col("iid").isNotNull() & F.col("datadate").isNotNull())
    exact = prices.groupBy(*prices.columns).agg(F.count("*").alias("_n"))
    return (exact.groupBy(*PRICE_KEY).agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct("prccd").alias("n_closes"),
        (F.sum("_n") - F.count("*")).alias("n_identical"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
        .where(F.col("n_rows") >= 2)
        .select(*PRICE_KEY, F.col("n_rows").cast("bigint"), F.col("n_closes").cast("bigint"),
                F.col("n_identical").cast("bigint"), "first_loaded", "last_loaded"))


def daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Split-adjusted daily return of every listing."""
    return returns_table(spark, folder)


def firm_listing_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per firm: listings, current price rows and first and last trading day."""
    firms = read_table(spark, folder, "firms").select("gvkey", "conm")
    per_firm = load_current(spark, folder).groupBy("gvkey").agg(
        F.count_distinct("iid").alias("n_listings"), F.count("*").alias("n_rows"),
        F.min("datadate").alias("first_date"), F.max("datadate").alias("last_date"))
    return (firms.join(per_firm, "gvkey", "left")
            .select("gvkey", "conm",
                    F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
                    F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
                    "first_date", "last_date"))


def volume_by_exchange_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly traded shares by exchange, with per-year subtotals and a grand total."""
    firms = read_table(spark, folder, "firms").select("gvkey", "exchg")
    rows = load_current(spark, folder).join(firms, "gvkey").select(
        F.year("datadate").alias("year"), "exchg", "gvkey", "cshtrd")
    return (rows.rollup("year", "exchg").agg(
        F.count("*").alias("n_rows"), F.sum("cshtrd").alias("total_volume"),
        F.count_distinct("gvkey").alias("n_firms"))
        .select(F.col("year").cast("int"), F.col("exchg").cast("int"), F.col("n_rows").cast("bigint"),
                "total_volume", F.col("n_firms").cast("bigint")))


def top_dollar_volume_days(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Per year, the ``k`` listing-days with the largest close times shares traded.

    The rank filter lets Spark insert a partial per-partition limit before
    the shuffle, so each year's partition receives only candidate rows.
    """
    rows = (load_current(spark, folder).where(F.col("prccd").isNotNull() & F.col("cshtrd").isNotNull())
            .select(F.year("datadate").alias("year"), *PRICE_KEY,
                    (F.col("prccd") * F.col("cshtrd")).alias("dollar_volume")))
    w = Window.partitionBy("year").orderBy(F.desc("dollar_volume"), "gvkey", "iid", "datadate")
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("year").cast("int"), F.col("rank").cast("int"), *PRICE_KEY, "dollar_volume"))


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly open-high-low-close-volume bars per listing (unadjusted prices)."""
    rows = load_current(spark, folder).withColumn("month", F.trunc("datadate", "month"))
    close_day = F.when(F.col("prccd").isNotNull(), F.col("datadate"))
    return rows.groupBy(*LISTING, "month").agg(
        F.min_by("prccd", close_day).alias("first_close"),
        F.max("prchd").alias("high"),
        F.min("prcld").alias("low"),
        F.max_by("prccd", close_day).alias("last_close"),
        F.sum("cshtrd").alias("volume"),
        F.count("*").alias("n_days")).select(
        *LISTING, "month", "first_close", "high", "low", "last_close", "volume",
        F.col("n_days").cast("bigint"))


def weekdays_through(d: Column) -> Column:
    """Monday-to-Friday dates from 1970-01-05 (a Monday) through ``d``."""
    x = F.datediff(d, F.lit("1970-01-05").cast("date")) + 1
    return F.floor(x / 7) * 5 + F.least(F.pmod(x, F.lit(7)), F.lit(5))


def trading_gaps(spark: SparkSession, folder: str, min_weekdays: int = 5) -> DataFrame:
    """Consecutive stored days of a listing with ``min_weekdays`` or more weekdays between."""
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    pairs = load_current(spark, folder).select(
        *LISTING, F.col("datadate").alias("gap_start"), F.lead("datadate").over(w).alias("gap_end"))
    missing = weekdays_through(F.date_sub("gap_end", 1)) - weekdays_through(F.col("gap_start"))
    return (pairs.where(F.col("gap_end").isNotNull())
            .withColumn("missing_weekdays", missing.cast("int"))
            .where(F.col("missing_weekdays") >= min_weekdays))


def stale_price_runs(spark: SparkSession, folder: str, min_rows: int = 5) -> DataFrame:
    """Runs of at least ``min_rows`` consecutive rows with an unchanged close and zero volume."""
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    flat = (F.col("cshtrd") == 0) & F.col("prccd").isNotNull()
    rows = load_current(spark, folder).select(*LISTING, "datadate", "prccd", F.coalesce(flat, F.lit(False)).alias("flat"))
    continues = F.lag("flat").over(w) & (F.lag("prccd").over(w) == F.col("prccd"))
    rows = rows.withColumn("start", F.when(F.col("flat") & ~F.coalesce(continues, F.lit(False)), 1).otherwise(0))
    rows = rows.withColumn("run_id", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (rows.where("flat").groupBy(*LISTING, "run_id").agg(
        F.min("datadate").alias("run_start"), F.max("datadate").alias("run_end"),
        F.count("*").alias("n_rows"), F.first("prccd").alias("close"))
        .where(F.col("n_rows") >= min_rows)
        .select(*LISTING, "run_start", "run_end", F.col("n_rows").cast("bigint"), "close"))


def sanity_rules() -> dict[str, Column]:
    """Price rules by name, each judged only where its values are non-null."""
    return {
        "high_below_low": F.col("prchd") < F.col("prcld"),
        "close_above_high": F.col("prccd") > F.col("prchd"),
        "close_below_low": F.col("prccd") < F.col("prcld"),
        "nonpositive_close": F.col("prccd") <= 0,
        "negative_volume": F.col("cshtrd") < 0,
        "nonpositive_factor": F.col("ajexdi") <= 0,
    }


def price_sanity_violations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current price row and basic price rule it breaks."""
    broken = F.array(*[F.when(cond, F.lit(name)) for name, cond in sanity_rules().items()])
    return (load_current(spark, folder)
            .select(*PRICE_KEY, F.explode(F.filter(broken, lambda x: x.isNotNull())).alias("rule")))


def split_events(spark: SparkSession, folder: str) -> DataFrame:
    """Splits and reverse splits: changes in a listing's cumulative adjustment factor."""
    rows = load_current(spark, folder).where(F.col("ajexdi").isNotNull()).select(*PRICE_KEY, "ajexdi")
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    rows = rows.withColumn("factor_before", F.lag("ajexdi").over(w))
    return (rows.where(F.col("factor_before").isNotNull() & (F.col("factor_before") != F.col("ajexdi")))
            .select(*PRICE_KEY, "factor_before", F.col("ajexdi").alias("factor_after"),
                    F.try_divide("factor_before", "ajexdi").alias("ratio")))


def rolling_volatility(spark: SparkSession, folder: str, window_rows: int = 21) -> DataFrame:
    """Trailing sample volatility of daily returns over ``window_rows`` rows."""
    w = Window.partitionBy(*LISTING).orderBy("datadate").rowsBetween(-(window_rows - 1), 0)
    rows = returns_table(spark, folder).select(
        *PRICE_KEY, F.count("ret").over(w).alias("_n"), F.stddev_samp("ret").over(w).alias("vol_21"))
    return rows.where(F.col("_n") == window_rows).drop("_n")


def index_levels(returns: DataFrame) -> DataFrame:
    """Daily equal-weighted market return and its index level compounded from 100.

    One row per trading date: the running product is a window over the
    dates only, which the calendar bounds.
    """
    upto = Window.orderBy("datadate").rowsBetween(Window.unboundedPreceding, 0)
    return market_returns(returns).select(
        "datadate", F.col("n_listings").cast("bigint"), "ew_return",
        (F.lit(100.0) * F.product(F.lit(1.0) + F.col("ew_return")).over(upto)).alias("level"))


def equal_weight_index(spark: SparkSession, folder: str) -> DataFrame:
    """The equal-weighted market index over the stored prices."""
    return index_levels(returns_table(spark, folder))


def capm_beta(spark: SparkSession, folder: str, min_days: int = 100) -> DataFrame:
    """Yearly beta of each listing against the equal-weighted market return."""
    rets = returns_table(spark, folder).where(F.col("ret").isNotNull())
    mkt = market_returns(rets).select("datadate", F.col("ew_return").alias("m"))
    joined = rets.join(mkt, "datadate").withColumn("year", F.year("datadate"))
    stats = joined.groupBy(*LISTING, "year").agg(
        F.count("*").alias("n_days"), F.covar_pop("ret", "m").alias("_cov"), F.var_pop("m").alias("_var"))
    return (stats.where((F.col("n_days") >= min_days) & (F.col("_var") != 0))
            .select(*LISTING, F.col("year").cast("int"), F.col("n_days").cast("bigint"),
                    (F.col("_cov") / F.col("_var")).alias("beta")))


def period_end_prices(current: DataFrame, period: Column, name: str) -> DataFrame:
    """Adjusted close on each listing's latest usable row in each period."""
    adj = adjusted_close(F.col("prccd"), F.col("ajexdi"))
    return (current.where(adj.isNotNull()).withColumn("_adj", adj).withColumn(name, period)
            .groupBy(*LISTING, name).agg(F.max_by("_adj", "datadate").alias("price")))


def momentum_deciles(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly 12-minus-1 momentum per listing, sorted into deciles within the month."""
    ends = period_end_prices(load_current(spark, folder), F.trunc("datadate", "month"), "pmonth")
    lag1 = ends.select(*LISTING, F.add_months("pmonth", 1).alias("month"), F.col("price").alias("p1"))
    lag12 = ends.select(*LISTING, F.add_months("pmonth", 12).alias("month"), F.col("price").alias("p12"))
    mom = lag1.join(lag12, [*LISTING, "month"]).select(
        "month", *LISTING, (F.try_divide("p1", "p12") - 1).alias("mom")).where("mom IS NOT NULL")
    w = Window.partitionBy("month").orderBy("mom", "gvkey", "iid")
    n = F.count("*").over(Window.partitionBy("month"))
    return mom.withColumn("decile", (F.floor(10 * (F.row_number().over(w) - 1) / n) + 1).cast("int"))


def annual_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar-year buy-and-hold return of each listing from adjusted year-end prices."""
    ends = period_end_prices(load_current(spark, folder), F.year("datadate"), "year")
    prev = ends.select(*LISTING, (F.col("year") + 1).alias("year"), F.col("price").alias("_prev"))
    return (ends.join(prev, [*LISTING, "year"], "left")
            .select(*LISTING, F.col("year").cast("int"), F.col("price").alias("year_end_price"),
                    (F.try_divide("price", "_prev") - 1).alias("ret")))


def ticker_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which listing used each ticker and when, with the number of firms sharing it."""
    from tablefeed.functions.cells import trim_cell
    rows = load_current(spark, folder).withColumn("tic", trim_cell("tic")).where(
        F.col("tic").isNotNull() & (F.col("tic") != ""))
    spans = rows.groupBy("tic", *LISTING).agg(
        F.min("datadate").alias("first_date"), F.max("datadate").alias("last_date"), F.count("*").alias("n_rows"))
    holders = spans.groupBy("tic").agg(F.count_distinct("gvkey").alias("n_holders"))
    return spans.join(holders, "tic").select(
        "tic", *LISTING, "first_date", "last_date", F.col("n_rows").cast("bigint"), F.col("n_holders").cast("bigint"))


def hot_firm_price_window(spark: SparkSession, folder: str, gvkey: int = 17384,
                          start: str = "2024-01-01") -> DataFrame:
    """The stored rows of one firm from ``start`` on, numbered in date order.

    Both filters reach the Parquet scan.  The numbering counts rows per day
    and offsets each day by the days before it, so no single task sorts the
    firm's whole history.
    """
    rows = (read_table(spark, folder, "prices_daily")
            .where((F.col("gvkey") == gvkey) & (F.col("datadate") >= F.lit(start).cast("date")))
            .select("iid", "datadate", "prccd", "cshtrd", "loaded_at"))
    out = ordinal(rows, F.col("datadate"), [F.col("iid"), F.col("loaded_at")])
    return out.select("ord", "iid", "datadate", "prccd", "cshtrd", "loaded_at")


def approx_return_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of daily returns per month."""
    rets = returns_table(spark, folder).where(F.col("ret").isNotNull()).withColumn(
        "month", F.trunc("datadate", "month"))
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    return rets.groupBy("month").agg(F.count("*").alias("n_returns"), q.alias("_q")).select(
        "month", F.col("n_returns").cast("bigint"), F.col("_q")[0].alias("q01"),
        F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q99"))


def approx_column_profile(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Rows, nulls and approximate distinct values of every stored price column.

    One scan computes every column's counts and HyperLogLog++ sketch; the
    one-row result is then unpivoted to one row per column.
    """
    prices = read_table(spark, folder, "prices_daily")
    aggs = []
    for c in prices.columns:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                 F.approx_count_distinct(c, rsd).alias(f"{c}__distinct")]
    wide = prices.agg(F.count("*").alias("_rows"), *aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__null").cast("bigint").alias("n_null"),
                 F.col(f"{c}__distinct").cast("double").alias("approx_distinct")) for c in prices.columns]))
    return wide.select(F.col("_rows").cast("bigint").alias("n_rows"), stacked.alias("s")).select(
        "s.column_name", "n_rows", "s.n_null", "s.approx_distinct")
