"""Reference SQL queries for each job's output with default parameters.

The queries run in DuckDB against the source tables and favour clarity over performance. They serve both as a precise
specification and as an independent test oracle for each job.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_job_sql(job: Callable) -> str | None:
    """Return the query in ``<job>.sql`` next to the job's module, or ``None`` if there is no such file."""
    return _render_sql(job.__name__) if job.__name__ in _SQL_FILES else None


def _render_sql(name: str) -> str:
    """Read a SQL file and recursively replace each ``${other_job}`` placeholder with that job's query."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _render_sql(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
