"""Load reference SQL for validating job output on small tables with DuckDB.

Each statement is stored as ``sql/<job name>.sql`` next to the job's module. It references the input
tables by name and may use the shared views in ``plans/sql/views``.
"""

import inspect
import re
from pathlib import Path

from polypin.registry import Job

_VIEWS_DIR = Path(__file__).parent / "plans" / "sql" / "views"
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statement(job: Job) -> str | None:
    """Return the job's reference SQL with its views inlined as CTEs, or None if it has no SQL."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    if not path.exists():
        return None
    sql = path.read_text()
    ctes = {**_resolve_view_dependencies(sql), "stated_result": sql}
    cte_definitions = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM stated_result"


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the views that ``sql`` references, directly or transitively, in dependency order."""
    views: dict[str, str] = {}
    for name in _RELATION_PATTERN.findall(sql):
        if (path := _VIEWS_DIR / f"{name}.sql").exists():
            view_sql = path.read_text()
            views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views
