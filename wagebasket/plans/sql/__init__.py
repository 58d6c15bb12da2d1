"""DuckDB reference queries for the jobs whose results can be expressed exactly in SQL.

Each query is an independent implementation of a job, and the tests compare their results.
The queries expect the six source tables as views. Money is held in integer cents and percentages in
basis points (``_bp``), so that ties are represented exactly when passed to ``round``.
"""

from collections.abc import Callable
from importlib.resources import files


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs in ``shared_steps.sql`` to a query to form a complete statement."""
    ctes = (files(__name__) / "shared_steps.sql").read_text(encoding="utf-8")
    return f"{ctes}\nSELECT * FROM (\n{query})"


def load_job_sql(job: Callable) -> str | None:
    """Load ``sql/<module>/<job>.sql`` from the job's package with the shared CTEs, if it exists."""
    package, _, module = job.__module__.rpartition(".")
    if not package:
        return None
    path = files(package) / "sql" / module / f"{job.__name__}.sql"
    return (
        with_shared_ctes(path.read_text(encoding="utf-8")) if path.is_file() else None
    )
