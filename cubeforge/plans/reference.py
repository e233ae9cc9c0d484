"""Reference SQL for the jobs, as a second statement of what they return.

Each ``sql/<job>.sql`` file is written for DuckDB over the source tables
registered as views under their table names.  ``{clean_lines}``,
``{catalog_lines}``, ``{employee_tree}`` and ``{audit_builds}`` stand for the
shared common-table expressions of the files of those names.  The test
suite runs the SQL and compares its rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
# Shared common-table-expression fragments, referenced as {name} in job SQL.
_FRAGMENTS = ("clean_lines", "catalog_lines", "employee_tree", "audit_builds")


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with shared fragments expanded."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    for fragment in _FRAGMENTS:
        marker = "{" + fragment + "}"
        if marker in text:
            text = text.replace(marker, (_SQL_DIR / f"{fragment}.sql").read_text())
    return text


def reference_sql_names() -> list[str]:
    """Every job that has reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if p.stem not in _FRAGMENTS)
