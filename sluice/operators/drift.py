"""Find and repair the key ranges in which a landed table has drifted from its source.

Both tables are first reduced to a checksum for each range of keys. Only the rows of ranges whose checksums
differ are then compared, so one changed row among very many costs one pass over each table and a look at its range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.operators.ingest import stage_rows


def key_range(key: str, width: int) -> Column:
    """The least key of a row's range: keys from ``r * width`` up to the next such number; NULL keys form one of their own."""
    return F.col(key) - F.pmod(F.col(key), F.lit(width))


def range_checksums(df: DataFrame, key: str, width: int) -> DataFrame:
    """For each range: its ``rows`` and two sums of row hashes, which no order of the rows changes.

    Hashes skip NULL values, so the places of NULLs are hashed as well.
    """
    places = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    total = [F.sum(F.xxhash64(F.lit(seed), places, *df.columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return df.groupBy(key_range(key, width).alias("range_start")).agg(
        F.count(F.lit(1)).alias("rows"), total[0].alias("sum_1"), total[1].alias("sum_2"))


def _in_ranges(df: DataFrame, ranges: DataFrame, key: str, width: int, how: str = "left_semi") -> DataFrame:
    return df.join(ranges.select(F.col("range_start").alias("__range")), key_range(key, width).eqNullSafe(F.col("__range")), how)


def drifted_ranges(source: DataFrame, landed: DataFrame, key: str, width: int = 1000) -> DataFrame:
    """Ranges whose source and landed rows differ as multisets of full rows (NULL equals NULL).

    Columns: ``range_start``, ``source_rows``, ``landed_rows``, ``missing_rows`` (source rows that are not landed as often)
    and ``surplus_rows`` (landed rows that the source does not hold as often).
    """
    left, right = (range_checksums(df, key, width).alias(side) for df, side in ((source, "s"), (landed, "l")))
    joined = left.join(right, F.col("s.range_start").eqNullSafe(F.col("l.range_start")), "full_outer")
    differs = F.lit(False)
    for c in ("rows", "sum_1", "sum_2"):
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}"))
    suspects = joined.where(differs).select(F.coalesce("s.range_start", "l.range_start").alias("range_start"))

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return _in_ranges(df, suspects, key, width).withColumns({"__source": F.lit(sign), "__landed": F.lit(1 - sign)})

    per_row = (signed(source, 1).unionByName(signed(landed.select(*source.columns), 0)).groupBy(*source.columns)
               .agg(F.sum("__source").alias("s"), F.sum("__landed").alias("l")))
    return per_row.groupBy(key_range(key, width).alias("range_start")).agg(
        F.sum("s").alias("source_rows"), F.sum("l").alias("landed_rows"),
        F.sum(F.greatest(F.col("s") - F.col("l"), F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(F.col("l") - F.col("s"), F.lit(0))).alias("surplus_rows")).where("missing_rows + surplus_rows > 0")


def repair_drift(source: DataFrame, store, table: str, key: str, width: int = 1000) -> DataFrame:
    """Replace the landed rows of drifted ranges with the source's; returns the ranges as ``drifted_ranges`` found them.

    Keys above the landed watermark await the next load and are left out; without a landed key nothing is compared.
    Readers see the old table or the repaired one. A table without drift is not written; in one with drift,
    the other ranges' rows are carried over as they are.
    """
    mark = store.max_value(table, key)[0]
    known = source.where(F.col(key).isNull() | (F.col(key) <= F.lit(mark))) if mark is not None else source.limit(0)
    landed = store.read(table).select(*source.columns)
    found = stage_rows(drifted_ranges(known, landed if mark is not None else landed.limit(0), key, width), store, f"drift_{table}")
    if not found.isEmpty():
        kept = _in_ranges(landed, found, key, width, "left_anti")
        store.overwrite(table, kept.unionByName(_in_ranges(known, found, key, width)))
    return found
