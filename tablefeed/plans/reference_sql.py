"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file beside the jobs reads the stored tables as views
named after them.  Tests run it with DuckDB over the same Parquet files and
compare it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
