"""Incremental loads: which delivered rows a keyed, watermark, insert-ignore
or upsert load writes, with files applied in arrival order.

Each ``*_rows`` function takes the converted batch (one row per delivered
row, with a file sequence number ``seq`` and the in-file ``row_no``) and the
stored target, and returns the rows the sequential file-by-file load would
write -- computed in one declarative plan rather than one job per file:

* by key: a new key is written by the first file holding it, all of that
  file's rows with it; later files find it stored.
* by watermark: the mark before file f is the larger of the stored maximum
  and the maximum date of every earlier file (an earlier file's largest date
  either was written or was already below the mark).
* watermark with a unique key: rows past the mark can never collide with
  stored rows, whose dates are all at or below the mark, so only the first
  row of each key within a file survives.
* insert-ignore: a new key keeps only its first row in (file, row) order.
* upsert: a key's last row in (file, row) order replaces every stored row
  with that key.

Keys with a null part never match anything, as with SQL equality.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ = "seq"
ROW = "row_no"


def check_keys(keys) -> list[str]:
    """Normalise a key argument: a single name is one column; empty is an error."""
    if isinstance(keys, str):
        keys = [keys]
    keys = list(keys or [])
    if not keys:
        raise ValueError("key_cols must name at least one column")
    return keys


def full_key(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def stored_keys(target: DataFrame, keys: list[str], batch: DataFrame) -> DataFrame:
    """The batch's keys that ``target`` holds.

    The stored table is probed with the batch's keys where it lies: a small
    batch is sent to it, and only matches are shuffled.
    """
    wanted = batch.where(full_key(keys)).select(*keys).distinct()
    return target.where(full_key(keys)).select(*keys).join(wanted, keys, "left_semi").distinct()


def new_rows_by_key(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key does not occur in ``target`` (null parts never match).

    A ``left_anti`` join with the few keys that the target and the batch share.
    """
    keys = check_keys(keys)
    return batch.join(stored_keys(target, keys, batch), keys, "left_anti")


def high_watermark(target: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row with the maximum non-null value of each column (null when none)."""
    return target.agg(*[F.max(c).alias(alias) for c, alias in columns.items()])


def rows_after_watermark(batch: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Batch rows with ``column`` null or past the target's maximum.

    The mark is a scalar subquery (one global aggregate of the target), so
    the batch is filtered where it is and never shuffled.
    """
    mark = target.agg(F.max(column)).scalar()
    return batch.where(mark.isNull() | F.col(column).isNull() | (F.col(column) > mark))


def append_by_key_rows(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows a file-by-file keyed append writes (stored rows never change)."""
    keys = check_keys(keys)
    full = batch.where(full_key(keys))
    fresh = full.join(stored_keys(target, keys, batch), keys, "left_anti")
    first = fresh.groupBy(*keys).agg(F.min(SEQ).alias("_first"))
    kept = fresh.join(first, keys).where(F.col(SEQ) == F.col("_first")).drop("_first")
    return kept.select(*batch.columns).unionByName(batch.where(~full_key(keys)))


def file_marks(batch: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """The watermark each file sees: stored maximum or any earlier file's maximum.

    The per-file table holds one row per file, so the running maximum over
    it is a small single-partition window, whatever the batch size.
    """
    stored = target.agg(F.max(column)).scalar()
    per_file = batch.groupBy(SEQ).agg(F.max(column).alias("_file_max"))
    earlier = Window.orderBy(SEQ).rowsBetween(Window.unboundedPreceding, -1)
    return (per_file.withColumn("_prev", F.max("_file_max").over(earlier))
            .select(SEQ, F.greatest(F.col("_prev"), stored).alias("_mark")))


def append_by_watermark_rows(batch: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Rows a file-by-file watermark append writes; ties and late rows are dropped."""
    marks = file_marks(batch, target, column)
    return (batch.join(marks, SEQ, "left")
            .where(F.col("_mark").isNull() | F.col(column).isNull() | (F.col(column) > F.col("_mark")))
            .drop("_mark"))


def _first_in_order(rows: DataFrame, group: list[str], order: list[str], last: bool = False) -> DataFrame:
    """Keep the row of each group that comes first (or last) in ``order``.

    A grouped ``min``/``max`` of the order struct followed by an equi-join:
    the aggregate combines map-side, so a hot group does not land whole in
    one task.  ``order`` must identify a row within its group.
    """
    agg = F.max if last else F.min
    pick = rows.groupBy(*group).agg(agg(F.struct(*order)).alias("_pos"))
    return (rows.join(pick, group)
            .where(F.struct(*order) == F.col("_pos")).drop("_pos"))


def watermark_unique_rows(batch: DataFrame, target: DataFrame, column: str, unique_key: list[str]) -> DataFrame:
    """Watermark append into a table with a unique key: the first row per key in a file."""
    unique_key = check_keys(unique_key)
    cands = append_by_watermark_rows(batch, target, column)
    full = cands.where(full_key(unique_key))
    kept = _first_in_order(full, [SEQ, *unique_key], [ROW])
    return kept.select(*batch.columns).unionByName(cands.where(~full_key(unique_key)))


def insert_ignore_rows(batch: DataFrame, target: DataFrame, unique_key: list[str]) -> DataFrame:
    """Rows an ``INSERT IGNORE`` load writes: stored keys win, then the earliest row."""
    unique_key = check_keys(unique_key)
    full = batch.where(full_key(unique_key))
    fresh = full.join(stored_keys(target, unique_key, batch), unique_key, "left_anti")
    kept = _first_in_order(fresh, unique_key, [SEQ, ROW])
    return kept.select(*batch.columns).unionByName(batch.where(~full_key(unique_key)))


def upsert_table(batch: DataFrame, target: DataFrame, unique_key: list[str]) -> DataFrame:
    """The whole target after upserting: each batch key's last row replaces stored rows.

    ``batch`` must already carry the target's columns (plus ``seq`` and
    ``row_no``).  Stored rows with a null key part are never replaced.
    """
    unique_key = check_keys(unique_key)
    cols = target.columns
    full = batch.where(full_key(unique_key))
    last = _first_in_order(full, unique_key, [SEQ, ROW], last=True)
    batch_keys = full.select(*unique_key).distinct()
    kept = target.join(batch_keys, unique_key, "left_anti")
    return (kept.select(*cols)
            .unionByName(last.select(*cols))
            .unionByName(batch.where(~full_key(unique_key)).select(*cols)))
