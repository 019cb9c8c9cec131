"""Price jobs on prices and deliveries made up for the test: zeros, nulls, repeated keys and files without stored keys."""

import datetime as dt

import pytest

from tablefeed.plans import prices

PRICES = ("gvkey long, iid string, datadate date, tic string, prccd double, prchd double, prcld double, "
          "cshtrd double, ajexdi double, curcdd string, loaded_at timestamp_ntz")
CELLS = ["gvkey", "iid", "datadate", "tic", "prccd", "prchd", "prcld", "cshtrd", "ajexdi", "curcdd"]


def price(gvkey, day, close, factor=1.0):
    return gvkey, "01", day, "T", close, None, None, 1.0, factor, "USD", dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("prices"))
    months = [dt.date(2023 + k // 12, k % 12 + 1, 15) for k in range(24)]
    rows = [price(1, m, 0.0 if k == 0 else float(k)) for k, m in enumerate(months)]
    rows += [price(2, m, 10.0, f) for m, f in zip(months, (2.0, 0.0, 1.0, 1.0))]
    rows += [price(3, months[11], 0.0), price(3, months[23], 5.0), rows[0], price(None, months[0], 1.0), price(4, None, 1.0)]
    spark.createDataFrame(rows, PRICES).write.parquet(f"{place}/prices_daily.parquet")
    first, second = str(months[0]), str(months[1])
    cells = [("a", "1", first), ("a", "001", first), ("a", "9", first), ("a", "1", second), ("a", "x", second),
             ("b", "8", "2030-01-01"), ("c", "NA", first)]
    batch = [(f, k, g, "01", d, "T", "1", None, None, "1", "1", "USD") for k, (f, g, d) in enumerate(cells)]
    spark.createDataFrame(batch, f"file_name string, row_no long, {', '.join(f'{c} string' for c in CELLS)}").write.parquet(
        f"{place}/price_batches.parquet")
    return place


def test_zero_prices_and_factors_give_no_return(spark, folder):
    splits = {(r.gvkey, r.datadate.month): r.ratio for r in prices.split_events(spark, folder).collect()}
    assert splits == {(2, 2): None, (2, 3): 0.0}
    yearly = {(r.gvkey, r.year): r.ret for r in prices.annual_returns(spark, folder).collect()}
    assert yearly == {(1, 2023): None, (1, 2024): 23 / 11 - 1, (2, 2023): None, (3, 2023): None, (3, 2024): None}
    momentum = {r.month: r.mom for r in prices.momentum_deciles(spark, folder).where("gvkey = 1").collect()}
    assert dt.date(2024, 1, 1) not in momentum and momentum[dt.date(2024, 2, 1)] == 12 / 1 - 1
