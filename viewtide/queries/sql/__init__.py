"""DuckDB SQL reference implementations of the exact queries, not optimized for scale.

The tests compare Spark results against these. Input tables must be registered as views with the
same names, and all result timestamps are UTC.
"""

from importlib.resources import files
from string import Template


def plain_sql(name: str, **parameters: object) -> str:
    """Render `<name>.sql` as an executable statement, substituting each `$parameter`."""
    return with_common_tables(
        Template(_read_sql_file(name)).safe_substitute(parameters)
    )


def with_common_tables(statement: str) -> str:
    """Prepend the CTEs from `common.sql`, such as `clean`, to a statement."""
    return f"{_read_sql_file('common')}\nSELECT * FROM (\n{statement})"


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
