"""Unusual daily volumes: days on which a table received far more or fewer rows than before."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_counts(tables: Mapping[str, DataFrame], changed_at: str) -> DataFrame:
    """Rows of each table per calendar day of ``changed_at``; days without rows, between its first and last, count 0.

    Every table is counted where it lies; only one row per table, day and task is shuffled.
    """
    stamped = None
    for name, df in tables.items():
        days = df.select(F.lit(name).alias("table_name"), F.to_date(changed_at).alias("day")).where("day IS NOT NULL")
        stamped = days if stamped is None else stamped.unionByName(days)
    counts = stamped.groupBy("table_name", "day").agg(F.count(F.lit(1)).alias("row_count"))
    calendar = (counts.groupBy("table_name").agg(F.min("day").alias("first"), F.max("day").alias("last"))
                .select("table_name", F.explode(F.sequence("first", "last")).alias("day")))
    return calendar.join(counts, ["table_name", "day"], "left").select(
        "table_name", "day", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def volume_anomalies(counts: DataFrame, days: int = 14, deviations: int = 3) -> DataFrame:
    """Days whose count is more than ``deviations`` standard deviations from the mean of the ``days`` before.

    A table's first ``days`` days are not judged. With the sum S and the sum of squares Q of the earlier counts, a
    day with n rows stands out if ``(days * n - S)^2 > deviations^2 * (days * Q - S^2)``: whole numbers, so equality is exact.
    """
    before = Window.partitionBy("table_name").orderBy("day").rowsBetween(-days, -1)
    n = F.col("row_count").cast("decimal(18,0)")
    judged = counts.withColumns({"__days": F.count(F.lit(1)).over(before), "__s": F.sum("row_count").over(before),
                                 "__q": F.sum((n * n).cast("decimal(36,0)")).over(before)}).where(F.col("__days") == days)
    s = F.col("__s").cast("decimal(18,0)")
    distance, spread = days * n - s, (days * F.col("__q")).cast("decimal(38,0)") - s * s
    return judged.where(distance * distance > deviations ** 2 * spread).select(
        "table_name", "day", "row_count", (F.col("__s") / days).alias("expected"))
