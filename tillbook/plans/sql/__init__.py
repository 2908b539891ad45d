"""Reference implementations of the jobs in DuckDB SQL, used by tests to compute expected results.

`<job>.sql` defines the expected result of that job with its default parameters. A query can reference
another query, or a shared one in `shared/`, by its file name. Adding a suffix such as
`_before_2026_10_01` evaluates the referenced query against only the data loaded before that date.
"""

import re
from functools import cache
from pathlib import Path

from tillbook.sources.schemas import FEEDS

_SQL_DIR = Path(__file__).parent
_AS_OF_SEPARATOR = "_before_"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query for their full result."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a statement that requires only the input tables, with all dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{relation} AS (\n{_build_relation_sql(relation)})"
        for relation in _resolve_dependency_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }


def _resolve_dependency_order(name: str) -> list[str]:
    references = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_files().get(name, ""))
    dependencies = [
        ref
        for ref in references
        if ref.partition(_AS_OF_SEPARATOR)[0] in _load_sql_files()
    ]
    return list(
        dict.fromkeys(
            [
                *(
                    relation
                    for dep in dependencies
                    for relation in _resolve_dependency_order(dep)
                ),
                name,
            ]
        )
    )


def _build_relation_sql(relation: str) -> str:
    name, _, cutoff_date = relation.partition(_AS_OF_SEPARATOR)
    if not cutoff_date:
        return _load_sql_files()[name]
    cutoff_filter = f"loaded_at < DATE '{cutoff_date.replace('_', '-')}'"
    feed_ctes = ",\n".join(
        f"{feed.name} AS (SELECT * FROM main.{feed.name} WHERE {cutoff_filter})"
        for feed in FEEDS
    )
    return f"WITH {feed_ctes}\nSELECT * FROM ({build_statement(name)})"
