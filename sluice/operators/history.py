"""A history table: every version a key has had, and when the next one replaced it.

A version is a distinct full row. It is valid from its time of change until the next later one of its
key. A version that arrives late takes its place in time, which ends the one before it earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_validity(versions: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Add ``valid_to``: the key's next later time of change, NULL for its last one. Equal times share it."""
    in_time = Window.partitionBy(key).orderBy(changed_at)
    following = F.lead(changed_at).over(in_time)
    later = versions.withColumn("__next", F.when(following > F.col(changed_at), following))
    # Of versions with equal times, the last in order sees the next time; the others take it from there.
    return later.withColumn("valid_to", F.max("__next").over(Window.partitionBy(key, changed_at))).drop("__next")


def take_in_versions(source: DataFrame, store, table: str, key: str, changed_at: str, current: bool = True) -> bool:
    """Add the versions that ``source`` holds to the history ``table``; False if nothing changed.

    The table has the columns of ``source``, ``valid_to``, and ``in_source``: whether the source held the version
    when it was last taken in. With ``current=False`` the rows are past versions, such as an earlier copy of the
    source, and say nothing about what it holds now. Rows without a key are left out. Versions deleted at the source stay.

    Rows are shuffled once, by key. The table is replaced in one step, and only if a version is new or left the source.
    """
    columns = source.columns
    seen = source.where(F.col(key).isNotNull()).select(*columns, F.lit(current).alias("__now"), F.lit(None).cast("boolean").alias("__before"))
    if store.exists(table):
        seen = seen.unionByName(store.read(table).select(
            *columns, (F.lit(False) if current else F.col("in_source")).alias("__now"), F.col("in_source").alias("__before")))
    versions = seen.repartition(key).groupBy(*columns).agg(F.max("__now").alias("in_source"), F.max("__before").alias("__before"))
    if store.exists(table) and versions.where("__before IS NULL OR __before <> in_source").isEmpty():
        return False
    history = with_validity(versions.drop("__before"), key, changed_at)
    store.overwrite(table, history.select(*columns, "valid_to", "in_source"))
    return True
