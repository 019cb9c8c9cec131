"""Bad-tick detection on a made-up listing history."""

import datetime as dt
import math

from tablefeed.plans.anomalies import bad_ticks

SCHEMA = "gvkey bigint, iid string, datadate date, prccd double, ajexdi double"


def history():
    # Made up for the test: a gently wiggling price with a one-day spike that
    # reverts, a one-day drop that reverts, a lasting level shift and a 2:1 split.
    rows, day = [], dt.date(2024, 1, 1)
    for i in range(120):
        price = 100 * (1 + 0.01 * math.sin(i))
        factor = 1.0
        if i >= 90:
            price *= 1.5          # level shift: stays, not a bad tick
        if i >= 100:
            price /= 2            # split, undone by the factor
            factor = 2.0
        if i == 40:
            price *= 1.8          # spike
        if i == 60:
            price *= 0.4          # drop
        rows.append((1, "01", day + dt.timedelta(days=i), price, factor))
    return rows


def test_flags_reverting_spikes_only(spark):
    df = spark.createDataFrame(history(), SCHEMA)
    got = {(r.datadate, r.kind) for r in bad_ticks(df).collect()}
    start = dt.date(2024, 1, 1)
    assert got == {(start + dt.timedelta(days=40), "spike"), (start + dt.timedelta(days=60), "drop")}
