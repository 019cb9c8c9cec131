"""Cleaning text batches and converting them to a stored table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablefeed.functions.cells import clean_cell, convert_text, trim_cell


def trim_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Strip outer Unicode white space from the named text columns."""
    return df.withColumns({c: trim_cell(c) for c in columns})


def normalize_null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the named columns and turn null markers into nulls."""
    return df.withColumns({c: clean_cell(c) for c in columns})


def convert_to_schema(df: DataFrame, schema: T.StructType, keep: list[str],
                      bad_col: str = "bad_cols", clean: bool = True) -> DataFrame:
    """Convert text columns to the types of the same-named ``schema`` fields.

    Output: the ``keep`` columns, then every schema field present in ``df``
    in schema order with its converted value, then ``bad_col``: the names of
    the columns whose non-null cell did not convert, in schema order (empty
    when all converted).  Cells are cleaned first unless ``clean`` is False.
    A cell that fails becomes null, so the row can be quarantined or, with
    a lenient policy, stored with the null.
    """
    present = [f for f in schema.fields if f.name in df.columns]
    cleaned = {f.name: (clean_cell(f.name) if clean else F.col(f.name)) for f in present}
    staged = df.select(*[F.col(k) for k in keep],
                       *[cleaned[f.name].alias(f.name) for f in present])
    converted = {f.name: convert_text(F.col(f.name), f.dataType) for f in present}
    failures = [F.when(F.col(f.name).isNotNull() & converted[f.name].isNull(), F.lit(f.name))
                for f in present]
    bad = F.filter(F.array(*failures), lambda x: x.isNotNull()) if failures else F.array().cast("array<string>")
    return staged.select(*[F.col(k) for k in keep],
                         *[converted[f.name].alias(f.name) for f in present],
                         bad.alias(bad_col))


def quarantined_cells(converted: DataFrame, raw: DataFrame, id_cols: list[str],
                      bad_col: str = "bad_cols") -> DataFrame:
    """Rows whose conversion failed, with the raw text of each failing column.

    ``raw`` holds the untouched text columns keyed by ``id_cols``; the raw
    texts are picked by name into ``raw_cells``, aligned with ``bad_cols``.
    """
    text_cols = [c for c in raw.columns if c not in id_cols]
    bad = converted.where(F.size(bad_col) > 0).select(*id_cols, bad_col)
    cell_map = F.map_from_arrays(F.array(*[F.lit(c) for c in text_cols]),
                                 F.array(*[F.col(c) for c in text_cols]))
    return (bad.join(raw, id_cols, "inner")
            .select(*id_cols, bad_col,
                    F.transform(bad_col, lambda name: F.element_at(cell_map, name)).alias("raw_cells")))


def align_by_name(df: DataFrame, schema: T.StructType, extra: list[str] | None = None) -> DataFrame:
    """Arrange ``df`` into ``schema``'s columns by name and order.

    Columns the batch lacks become typed nulls; a batch column the target
    does not know is an error (names compare without case, as Spark's
    catalog does).  ``extra`` columns are carried after the table columns.
    """
    extra = extra or []
    known = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in known and c not in extra]
    if unknown:
        raise ValueError(f"columns unknown to the target table: {unknown}")
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        value = F.col(src).cast(f.dataType) if src else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols, *[F.col(c) for c in extra])
