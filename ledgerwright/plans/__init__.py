"""Job entry points. Each job is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of Parquet tables or a published warehouse. Jobs that write tables also
take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Jobs that can be expressed in SQL have a DuckDB reference query in ``sql/<job>.sql``.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL query."""
    return sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )


def reference_sql(job_name: str) -> str:
    """Load a job's reference query as a single SQL statement over the input tables."""
    return expand_sql((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with ``sql/<name>.sql`` as a subquery."""
    return re.sub(
        r"{{([\w/]+)}}", lambda match: f"(\n{reference_sql(match[1])})", statement
    )
