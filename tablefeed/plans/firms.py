"""Jobs over the firms security master.

Both are single scans: ``string_widths`` is one global aggregate (partial
maxima per task, one tiny final merge) and ``cusip_check`` is a per-row
projection built from built-in string functions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.cells import text_sql_type, trim_cell
from tablefeed.operators.components import components
from tablefeed.sources.tables import read_table

# Characters allowed in the first eight places of a CUSIP, besides digits and A-Z,
# with the values the check digit gives them.
CUSIP_SPECIALS = {"*": 36, "@": 37, "#": 38}
CUSIP_BODY_PATTERN = r"^[0-9A-Z*@#]{8}$"


def string_widths_of(df: DataFrame) -> DataFrame:
    """Longest value in characters and the external SQL text type of every string column."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not names:
        schema = "column_name string, max_chars int, sql_type string"
        return df.sparkSession.createDataFrame([], schema)
    widths = df.agg(*[F.max(F.length(F.col(n))).alias(n) for n in names])
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    long = widths.selectExpr(f"stack({len(names)}, {pairs}) as (column_name, max_chars)")
    return long.select("column_name", F.col("max_chars").cast("int").alias("max_chars"),
                       text_sql_type(F.col("max_chars")).alias("sql_type"))


def string_widths(spark: SparkSession, folder: str) -> DataFrame:
    return string_widths_of(read_table(spark, folder, "firms"))


def _char_value(ch: Column) -> Column:
    """Check-digit value of one character: digit, A-Z as 10-35, then the specials."""
    value = (F.when(ch.rlike("^[0-9]$"), F.ascii(ch) - 48)
             .when(ch.rlike("^[A-Z]$"), F.ascii(ch) - 55))
    for sym, v in CUSIP_SPECIALS.items():
        value = value.when(ch == sym, F.lit(v))
    return value


def cusip_check_digit(cusip: Column) -> Column:
    """Modulus-10 double-add-double check digit of the first eight characters."""
    total = F.lit(0)
    for pos in range(1, 9):
        v = _char_value(F.substring(cusip, pos, 1))
        if pos % 2 == 0:
            v = v * 2
        total = total + F.floor(v / 10) + v % 10
    return (10 - total % 10) % 10


def cusip_valid(cusip: Column) -> Column:
    body_ok = F.substring(cusip, 1, 8).rlike(CUSIP_BODY_PATTERN)
    digit_ok = F.substring(cusip, 9, 1) == cusip_check_digit(cusip).cast("string")
    return F.coalesce((F.length(cusip) == 9) & body_ok & digit_ok, F.lit(False))


def cusip_check(spark: SparkSession, folder: str) -> DataFrame:
    firms = read_table(spark, folder, "firms")
    c = F.col("cusip")
    return firms.select("gvkey", "cusip", F.substring(c, 1, 6).alias("issuer"),
                        F.substring(c, 7, 2).alias("issue"), cusip_valid(c).alias("valid"))


def identifier_links(firms: DataFrame) -> DataFrame:
    """``(gvkey, ident)``: a firm's trimmed ticker and 6-character issuer code, empty ones dropped."""
    tic = trim_cell("tic")
    issuer = F.substring(trim_cell("cusip"), 1, 6)
    pairs = firms.select("gvkey", F.array(
        F.when(tic != "", F.concat(F.lit("tic:"), tic)),
        F.when(issuer != "", F.concat(F.lit("issuer:"), issuer))).alias("_ids"))
    return pairs.select("gvkey", F.explode("_ids").alias("ident")).where(F.col("ident").isNotNull())


def firm_identifier_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Firms grouped by chains of shared tickers or issuer codes."""
    firms = read_table(spark, folder, "firms").where(F.col("gvkey").isNotNull())
    return components(firms.select("gvkey"), identifier_links(firms), "gvkey")
