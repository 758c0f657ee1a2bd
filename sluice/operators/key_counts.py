"""Running counts of landed keys, so that each load can report duplicated keys without a full count.

A count table beside the landing table holds one row per landed key. A load lands only keys above the largest
one landed before, so after it only those keys are counted, from the rows just landed, and appended. The table's
own largest key says how far it has counted: a run that stopped between landing and counting is made up for by the next.
Each load's counts are files of their own with a key range of their own, so a look at the latest keys reads no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.ingest import LoadLog, incremental_extract, incremental_load

DUPLICATES_SCHEMA = ("table_name", "row_key", "rows_before", "rows_after")


def counts_table(table: str) -> str:
    return f"_key_counts_{table}"


def _count(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias("row_key")).agg(F.count(F.lit(1)).alias("n"))


def count_landed_keys(store, table: str, key: str):
    """Bring the count table up to date; returns the largest key counted before, or None.

    While only rows without a key have landed, loads repeat them, so the table is then counted anew.
    """
    counts = counts_table(table)
    counted = store.max_value(counts, "row_key")[0] if store.exists(counts) else None
    if counted is not None:
        fresh = incremental_extract(store.read(table), key, counted)
        if not fresh.isEmpty():
            store.append(counts, _count(fresh, key))
    else:
        store.overwrite(counts, _count(store.read(table), key))
    return counted


def load_and_track_duplicates(source: DataFrame, store, table: str, key: str, log: LoadLog) -> DataFrame:
    """Load new rows, count their keys, and return the keys with more than one landed row.

    One row per key: ``table_name``, ``row_key`` (NULL is one value), ``rows_before`` and ``rows_after`` the load.
    """
    if store.exists(table):
        count_landed_keys(store, table, key)
    counts = counts_table(table)
    without_key = store.read(counts).where("row_key IS NULL").first() if store.exists(counts) else None
    incremental_load(source, store, table, key, log)
    counted = count_landed_keys(store, table, key)
    is_new = F.lit(True) if counted is None else F.col("row_key") > F.lit(counted)
    before = (F.when(F.col("row_key").isNull(), F.lit(without_key["n"] if without_key else 0))
              .when(is_new, F.lit(0)).otherwise(F.col("n")))
    return duplicated_keys(store, table).select(
        F.lit(table).alias("table_name"), "row_key", before.cast("bigint").alias("rows_before"), F.col("n").alias("rows_after"))


def duplicated_keys(store, table: str, above=None) -> DataFrame:
    """Keys with more than one landed row (``row_key``, ``n``), or only those above a key, such as the last load's."""
    return incremental_extract(store.read(counts_table(table)), "row_key", above).where("n > 1")
