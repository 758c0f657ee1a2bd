"""Column expressions shared by the checks.

A configured condition describes a *valid* row. A row violates it when the
condition is not true: false, or unknown because of a NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(condition: str | Column) -> Column:
    """Accept a Spark SQL predicate string or a Column."""
    return F.expr(condition) if isinstance(condition, str) else condition


def is_not_true(condition: str | Column) -> Column:
    """True where ``condition`` is false or NULL (SQL ``IS NOT TRUE``)."""
    return ~F.coalesce(as_column(condition), F.lit(False))


def is_true(condition: str | Column) -> Column:
    """True only where ``condition`` is true (SQL ``IS TRUE``)."""
    return F.coalesce(as_column(condition), F.lit(False))


def in_range(column: str | Column, low, high, low_inclusive: bool = False,
             high_inclusive: bool = True) -> Column:
    """``low < c <= high`` by default: open below, closed above."""
    c = F.col(column) if isinstance(column, str) else column
    above = c >= low if low_inclusive else c > low
    below = c <= high if high_inclusive else c < high
    return above & below


def all_null(*columns: str) -> Column:
    """True where every named column is NULL; an empty string is a value."""
    out = F.lit(True)
    for name in columns:
        out = out & F.col(name).isNull()
    return out


def case_insensitive_key(column: str | Column) -> Column:
    """The value a case-insensitive, trailing-space-insensitive database compares.

    Lower-cases every character and drops trailing spaces (only U+0020); leading
    spaces still count.
    """
    c = F.col(column) if isinstance(column, str) else column
    return F.lower(F.rtrim(c))
