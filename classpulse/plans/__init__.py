"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory holds the inputs listed in `classpulse.schemas.DATASETS` as NAME.parquet.
Queries that run a job do so in a new temporary directory and return the job's stored output.

Where a query can be expressed in plain SQL, sql/NAME.sql provides an independent reference
implementation in DuckDB's dialect, which the tests compare the query against.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__) / "sql"


def has_reference_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for the given name."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load reference SQL, recursively replacing each {{other}} with other.sql as a subquery."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
