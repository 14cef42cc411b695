"""Reference SQL for the output of each plan, using its default options or those in ``saved``.

The queries target DuckDB and favor simplicity, using nested loops where the plans avoid them. No job runs them:
they serve as documentation, and the tests compare each plan against its reference query.
"""

from collections.abc import Callable
from importlib.resources import files

_SQL_DIR = files("moodtide.plans") / "sql"


def load_reference_sql(plan: Callable) -> str | None:
    """Return a self-contained query over views named after the input tables, or None if there is no SQL equivalent."""
    sql_file = _SQL_DIR / f"{plan.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (_SQL_DIR / "shared_steps.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
