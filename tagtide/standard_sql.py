"""Reference DuckDB SQL for the queries' results, independent of the Spark implementation.

Each statement is named after its query and stored in the adjacent `sql` directory. A `{{name}}`
placeholder expands to the subquery in `operators/sql/<name>.sql`. Tests validate every query
against its statement. Tables must be registered as views of the same name, in the UTC time zone.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def _expand_subqueries(statement: str) -> str:
    def load_subquery(placeholder: re.Match[str]) -> str:
        sql_file = files("tagtide.operators") / "sql" / f"{placeholder[1]}.sql"
        return f"(\n{_expand_subqueries(sql_file.read_text(encoding='utf-8'))})"

    return re.sub(r"\{\{(\w+)\}\}", load_subquery, statement)


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query, or None if it has no fixed expected result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        _expand_subqueries(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )
