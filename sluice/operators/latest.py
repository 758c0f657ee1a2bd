"""The current state of each key, when a table holds several versions of it.

The row with the greatest time of change wins. If several rows share that time, each column takes
its greatest non-NULL value among them, so the result depends on neither the order nor the number of rows.
Every aggregate is a maximum, so states of parts of the data merge into the state of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_states(df: DataFrame, keys: Sequence[str], changed_at: str) -> DataFrame:
    """For each key without a NULL: its greatest time of change, and for every other column the greatest
    (time of change, value) pair, in which a NULL value is the least."""
    others = [c for c in df.columns if c not in keys and c != changed_at]
    known = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return known.groupBy(*keys).agg(F.max(changed_at).alias(changed_at),
                                    *[F.max(F.struct(F.col(changed_at), F.col(c))).alias(c) for c in others])


def merged_states(states: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One state for each key, from states of parts of the data, old and new ones alike."""
    return states.groupBy(*keys).agg(*[F.max(c).alias(c) for c in states.columns if c not in keys])


def state_values(states: DataFrame, columns: Sequence[str], keys: Sequence[str], changed_at: str) -> DataFrame:
    """The rows that states stand for."""
    return states.select(*[F.col(c) if c in keys or c == changed_at else F.col(f"{c}.{c}").alias(c) for c in columns])


def latest_rows(df: DataFrame, key: str | Sequence[str], changed_at: str) -> DataFrame:
    """One row for each key without a NULL: its latest version, columns in the order of ``df``."""
    keys = [key] if isinstance(key, str) else list(key)
    return state_values(latest_states(df, keys, changed_at), df.columns, keys, changed_at)
