"""Helpers for building columns from SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str | Column) -> list[Column]:
    """Build aliased columns for `select`, `groupBy` or `agg`, e.g. `agg(*aliased_exprs(n="count(*)"))`."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def quote(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def quote_all(texts: Iterable[str]) -> str:
    """Return comma-separated SQL string literals for use in `IN (...)` or `array(...)`."""
    return ", ".join(quote(text) for text in texts)


def present(*columns: str) -> Column:
    """Return true where all columns are non-null."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def explode_rows(rows: Iterable[dict[str, str]]) -> Column:
    """Explode each input row into `rows`, each a mapping of column names to SQL expressions."""
    structs = (
        ", ".join(f"{expr} AS `{name}`" for name, expr in row.items()) for row in rows
    )
    return F.expr(
        "inline(array({}))".format(", ".join(f"struct({fields})" for fields in structs))
    )
