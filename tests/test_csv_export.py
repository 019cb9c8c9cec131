"""CSV export round trips: made-up odd rows, and the whole stored price table."""

import datetime as dt

from pyspark.sql import functions as F

from tablefeed.plans import exports
from tablefeed.sources.csv_files import export_csv, read_csv_export
from tablefeed.session import run_folder

from compare import assert_same_rows, duck_query

SCHEMA = "k bigint, s string, d date, x double, t timestamp_ntz"
# Made up for the test: separators, quotes, line breaks, blanks, empty text and nulls.
ODD = [
    (1, ' lead and trail ', dt.date(2024, 1, 2), 0.1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, 'comma, "quoted"', None, 1e-300, None),
    (3, "two\nlines\r\nand more", dt.date(1900, 1, 1), -0.0, dt.datetime(1970, 1, 1)),
    (4, None, None, None, None),
    (5, "", dt.date(2024, 2, 29), 123456789.123456789, dt.datetime(2024, 2, 29, 23, 59, 59, 1)),
    (5, "", dt.date(2024, 2, 29), 123456789.123456789, dt.datetime(2024, 2, 29, 23, 59, 59, 1)),
    (6, "\t tab", dt.date(2024, 3, 1), float("inf"), dt.datetime(2024, 3, 1, 0, 0, 0, 999999)),
]


def test_odd_rows_round_trip(spark):
    df = spark.createDataFrame(ODD, SCHEMA).repartition(3)
    out = run_folder(spark, "csv-test")
    export_csv(df, out)
    back = read_csv_export(spark, out, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    text = "".join(p.read_text() for p in sorted(__import__("pathlib").Path(out).glob("*.csv")))
    assert "\\N" in text and '"comma, ""quoted"""' in text


def test_prices_round_trip(spark, data_dir):
    folder = data_dir / "sf0.01"
    back = exports.csv_export(spark, str(folder))
    expected = duck_query(folder, "SELECT * FROM prices_daily", ["prices_daily"])
    assert back.columns == list(expected.columns)
    assert_same_rows(back.toPandas(), expected, rel=0)
    assert back.where(F.col("tic").startswith(" ")).count() == \
        int((expected["tic"].str.startswith(" ").fillna(False)).sum())
