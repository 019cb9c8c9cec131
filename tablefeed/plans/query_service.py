"""Jobs over the query log: cache behaviour of the SQL service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablefeed.session import run_folder
from tablefeed.sources.tables import read_table

CACHE_TTL_HOURS = 24
