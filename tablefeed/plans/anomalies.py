"""Bad-tick detection: isolated price spikes or drops that revert.

Each listing's normal behaviour is its robust scale of daily moves: the
median absolute split-adjusted log return over its whole history, scaled
by 1.4826 to estimate a standard deviation.  A row is a bad tick when the
move into it and the move out of it are both larger than ``k`` such
scales, point in opposite directions, and the price comes back: the two
moves cancel to within ``revert`` of the move in.  A genuine level shift
(no reversion) or a split (removed by the adjustment factor) is not
flagged.

The scale is a grouped approximate median (partial aggregates per task);
the moves come from per-listing windows over at most one row per trading
day, so no task holds more than one listing's calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablefeed.plans.prices import LISTING, PRICE_KEY, adjusted_close, load_current

MAD_TO_SIGMA = 1.4826


def bad_ticks(current: DataFrame, k: float = 6.0, revert: float = 0.5, min_days: int = 20) -> DataFrame:
    """Flagged rows of a current price table (one row per listing and day)."""
    adj = adjusted_close(F.col("prccd"), F.col("ajexdi"))
    priced = current.where(adj > 0).select(*PRICE_KEY, "prccd", F.log(adj).alias("_lp"))
    w = Window.partitionBy(*LISTING).orderBy("datadate")
    moves = priced.select(
        *PRICE_KEY, "prccd",
        (F.col("_lp") - F.lag("_lp").over(w)).alias("ret_in"),
        (F.lead("_lp").over(w) - F.col("_lp")).alias("ret_out"))
    scale = (moves.where(F.col("ret_in").isNotNull())
             .groupBy(*LISTING)
             .agg(F.percentile_approx(F.abs("ret_in"), 0.5, 10000).alias("_mad"),
                  F.count(F.lit(1)).alias("_n"))
             .where((F.col("_n") >= min_days) & (F.col("_mad") > 0))
             .select(*LISTING, (F.col("_mad") * MAD_TO_SIGMA).alias("sigma")))
    scored = moves.join(scale, LISTING)
    big_in = F.abs("ret_in") > k * F.col("sigma")
    big_out = F.abs("ret_out") > k * F.col("sigma")
    opposite = F.signum("ret_in") != F.signum("ret_out")
    reverts = F.abs(F.col("ret_in") + F.col("ret_out")) < revert * F.abs("ret_in")
    return (scored.where(big_in & big_out & opposite & reverts)
            .select(*PRICE_KEY, "prccd", "ret_in", "ret_out", "sigma",
                    (F.least(F.abs("ret_in"), F.abs("ret_out")) / F.col("sigma")).alias("score"),
                    F.when(F.col("ret_in") > 0, F.lit("spike")).otherwise(F.lit("drop")).alias("kind")))


def bad_tick_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Isolated spikes and drops that revert, flagged against each listing's normal moves."""
    return bad_ticks(load_current(spark, folder))
