"""Brute-force DuckDB reference implementations of two of the corpus queries."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

NEAR_DUPLICATE_GROUPS = (_SQL_DIR / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
BENCHMARK_CONTAMINATION = (_SQL_DIR / "benchmark_contamination.sql").read_text(
    encoding="utf-8"
)
