"""Named jobs and reports. Each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the stored tables (``<folder>/<table>.parquet``). Jobs that
publish write under :func:`burstline.config.job_dir`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states a query's result over the stored tables (used by tests)."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Every query with a DuckDB statement of its result."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
