"""Reference implementations of the jobs in plain DuckDB SQL.

Each subpackage keeps these queries in its ``sql`` folder. They favour clarity over speed, and the
tests compare their results with the Spark jobs. ``$name`` expands to the query in ``name.sql``.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_spec(name: str) -> bool:
    return name in _SQL_FILES


def spec_sql(name: str) -> str:
    """Render a self-contained query over views named after the tables in a data folder."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {n: f"(\n{spec_sql(n)})" for n in template.get_identifiers()}
    )
