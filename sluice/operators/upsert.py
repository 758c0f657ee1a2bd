"""Bring a landing table up to date by key, so that changed and late rows land too."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.operators.latest import latest_rows

UPSERT_AUDIT_SCHEMA = "table_name STRING, rows_before BIGINT, keys_inserted BIGINT, keys_updated BIGINT, rows_after BIGINT"


def upsert(source: DataFrame, store, table: str, key: str | Sequence[str], changed_at: str) -> tuple[int, int, int, int]:
    """Leave one row for each key of ``table`` or ``source``: the latest in either (see ``latest_rows``).

    Returns the landed rows before, the keys inserted and updated, and the landed rows after. A key counts as updated if
    its row equals none that it had. Keys deleted at the source stay; source rows without a key do not land, and landed
    ones stay as they are. The table is created when absent, and replaced in one step otherwise.
    """
    keys = [key] if isinstance(key, str) else list(key)
    columns = source.columns
    landed = store.read(table).select(*columns) if store.exists(table) else source.limit(0)
    has_key = " AND ".join(f"`{k}` IS NOT NULL" for k in keys)
    latest = latest_rows(source.unionByName(landed).repartition(*keys), keys, changed_at)
    # One row for each landed version, and one for each landed key: neither join repeats a row.
    versions = landed.where(has_key).distinct().withColumn("__same", F.lit(True)).alias("v")
    landed_keys = landed.where(has_key).select(*keys).distinct().withColumn("__known", F.lit(True))
    equal = F.lit(True)
    for c in columns:
        equal = equal & (F.col(f"n.{c}") == F.col(f"v.{c}") if c in keys else F.col(f"n.{c}").eqNullSafe(F.col(f"v.{c}")))
    marked = latest.alias("n").join(versions, equal, "left").select("n.*", "__same").join(landed_keys, keys, "left")
    without_key = landed.where(f"NOT ({has_key})").select("*", F.lit(True).alias("__same"), F.lit(True).alias("__known"))
    seen = Observation()
    rows = marked.unionByName(without_key).observe(
        seen, F.count(F.lit(1)).alias("after"), F.count_if(F.col("__known").isNull()).alias("inserted"),
        F.count_if(F.col("__known").isNotNull() & F.col("__same").isNull()).alias("updated"))
    before = landed.count()
    store.overwrite(table, rows.select(*columns))
    return before, seen.get["inserted"], seen.get["updated"], seen.get["after"]
