"""Factor premia against numpy's least squares, and exposures against the jobs that they combine."""

import datetime as dt

import numpy as np
import pandas as pd

from tablefeed.plans import prices, research, return_studies
from tablefeed.sources.tables import read_table

COLUMNS = "gvkey long, month date, size double, value double, momentum double, outcome double"


def test_premia_equal_least_squares(spark):
    random = np.random.default_rng(3)
    rows, want = [], {}
    for month in range(1, 7):
        x = random.normal(size=(9 if month == 1 else 40, 3)) * [2, 1e-4, 0.3] + [8, 0, 0.1]
        if month == 2:
            x[:, 2] = 3 * x[:, 0] - 1
        y = x @ [0.01, 5, -0.2] + random.normal(size=len(x))
        rows += [(k, dt.date(2024, month, 1), *map(float, r), float(z)) for k, (r, z) in enumerate(zip(x, y))]
        if month > 2:
            fit, *_ = np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y)
            want |= {(dt.date(2024, month, 1), f): b for f, b in zip(return_studies.FACTORS, fit[1:])}
    got = {(r.month, r.factor): r.premium for r in
           return_studies.monthly_premia(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[k] for k in want], list(want.values()), rtol=1e-6)


def test_exposures_combine_the_price_jobs(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = return_studies.factor_exposures(spark, folder).toPandas()
    daily = prices.daily_returns(spark, folder).toPandas().dropna(subset=["adj_close"])
    daily["month"] = pd.to_datetime(daily.datadate).dt.to_period("M")
    last = daily.sort_values("datadate").groupby(["gvkey", "iid", "month"]).tail(1)
    following = last.assign(month=last.month - 1)[["gvkey", "iid", "month", "adj_close"]]
    last = last.merge(following, on=["gvkey", "iid", "month"], suffixes=("", "_next"))
    last = last.merge(research.market_cap_asof(spark, folder).toPandas(), on=["gvkey", "iid", "datadate"])
    signal = prices.momentum_deciles(spark, folder).toPandas()
    signal["month"] = pd.to_datetime(signal.month).dt.to_period("M")
    last = last.merge(signal, on=["gvkey", "iid", "month"])
    equity = {(r.gvkey, r.datadate, r.csho): r.ceq for r in read_table(spark, folder, "fundamentals").where(
        "indfmt = 'INDL' AND consol = 'C' AND ceq IS NOT NULL").collect()}
    last = last[(last.mktcap > 0) & (last.adj_close != 0)]
    got["month"] = pd.to_datetime(got.month).dt.to_period("M")
    both = last.merge(got, on=["gvkey", "iid", "month"], how="outer", indicator=True)
    missing = both[both._merge != "both"]
    assert all((r.gvkey, r.fund_datadate, r.csho) not in equity for r in missing.itertuples())
    both = both[both._merge == "both"]
    assert len(both) > 500
    np.testing.assert_allclose(both["size"], np.log(both.mktcap))
    np.testing.assert_allclose(both.momentum, both.mom)
    np.testing.assert_allclose(both.outcome, both.adj_close_next / both.adj_close - 1, atol=1e-12)


def test_every_factor_has_a_row(spark, data_dir):
    rows = {r.factor: r for r in return_studies.factor_premia(spark, str(data_dir / "sf0.1")).collect()}
    assert set(rows) == set(return_studies.FACTORS) and all(r.n_months > 50 and r.t_stat for r in rows.values())
