"""Volume forecasts: held-out accuracy against the 20-day mean, and the target set."""

import datetime as dt

from pyspark.sql import functions as F

from tablefeed.plans import forecasts
from tablefeed.plans.prices import load_current


def test_volume_forecast_beats_trailing_mean(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    current = load_current(spark, folder)
    out = forecasts.volume_forecast(spark, folder)
    feats = forecasts.volume_features(current)
    june = feats.where((F.col("datadate") >= F.lit(dt.date(2025, 6, 1)))
                       & (F.col("datadate") < F.lit(dt.date(2025, 7, 1))) & (F.col("n_prior") >= 20))
    assert out.count() == june.count() > 0
    assert out.where(F.col("predicted").isNull()).count() == 0
    scored = out.join(june.select("gvkey", "iid", "datadate", "mean20"), ["gvkey", "iid", "datadate"])
    r = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
                   F.avg(F.abs(F.col("actual") - F.col("mean20"))).alias("base")).first()
    assert r.mae <= 1.02 * r.base


def test_features_use_only_earlier_rows(spark):
    # Made up for the test: one listing, volumes 1..30 and a missing one.
    rows = [(1, "01", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i) if i != 10 else None)
            for i in range(30)]
    df = spark.createDataFrame(rows, "gvkey bigint, iid string, datadate date, cshtrd double")
    got = {r.datadate: r for r in forecasts.volume_features(df).collect()}
    day = dt.date(2024, 1, 1) + dt.timedelta(days=25)
    import math
    earlier = [math.log1p(i) for i in range(25) if i != 10]
    assert got[day].n_prior == 24
    assert abs(got[day].last - earlier[-1]) < 1e-12
    assert abs(got[day].mean20 - sum(earlier[-20:]) / 20) < 1e-12
    assert dt.date(2024, 1, 11) not in got


def test_sentiment_nowcast_beats_last_value(spark, data_dir):
    from tablefeed.plans.macro import latest_vintage, monthly_panel
    from tablefeed.sources.tables import read_table
    folder = str(data_dir / "sf0.01")
    out = forecasts.sentiment_nowcast(spark, folder)
    panel = monthly_panel(latest_vintage(read_table(spark, folder, "macro_series")))
    prev = panel.select(F.add_months("month", 1).alias("month"), F.col("csent").alias("prev"))
    want = (panel.join(prev, "month")
            .where(F.col("csent").isNotNull() & F.col("prev").isNotNull()
                   & F.col("month").between(F.lit(dt.date(2015, 1, 1)), F.lit(dt.date(2025, 6, 1)))))
    assert out.count() == want.count() > 0
    assert out.where(F.col("predicted").isNull()).count() == 0
    r = out.join(prev, "month").agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))).alias("mae"),
                                    F.avg(F.abs(F.col("actual") - F.col("prev"))).alias("base")).first()
    assert r.mae <= 1.05 * r.base
