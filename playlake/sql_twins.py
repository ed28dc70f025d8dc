"""DuckDB SQL reference implementations of the queries, used to validate Spark's results.

Each package keeps its statements in a `sql` directory. A statement can include another as a subquery with `${name}`.
"""

from functools import cache
from pathlib import Path
from string import Template


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all SQL statements, keyed by file stem, with `${name}` references expanded recursively."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    raw_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for path in sql_dir.glob("*.sql")
    }

    @cache
    def render_sql(name: str) -> str:
        template = Template(raw_sql[name])
        return template.safe_substitute(
            {ref: f"(\n{render_sql(ref)})" for ref in template.get_identifiers()}
        )

    return {name: render_sql(name) for name in sorted(raw_sql)}
