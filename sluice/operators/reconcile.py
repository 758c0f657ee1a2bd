"""Compare a source with its landing copy.

An incremental load by watermark never copies late keys or later changes, and an
interrupted run can append rows twice. These operators show that drift: by count,
by key, and row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.checks import find_duplicates, not_in


def reconcile_join(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Landed rows joined to source rows on equal, non-NULL ``key``; target columns.

    An inner join: a key on ``k`` source rows and ``m`` landed rows yields each of
    the ``m`` landed rows ``k`` times, so that a uniqueness test on the result
    sees duplicates on either side.

    Instead of joining the raw source rows, which would send every row of a hot
    key to one task, the source is first reduced to one count per key (a partial
    aggregate on each partition). The join then matches each landed row with at
    most one count, and the ``k`` copies are generated where the row already is.
    """
    per_key = (source.where(F.col(key).isNotNull())
               .groupBy(F.col(key).alias("__key")).agg(F.count(F.lit(1)).alias("__k")))
    joined = target.join(per_key, target[key] == per_key["__key"], "inner")
    return (joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__k").cast("int"))))
            .select(*[target[c] for c in target.columns]))


def reconcile_join_tests(source: DataFrame, target: DataFrame, key: str, model: str) -> DataFrame:
    """The ``unique`` and ``not_null`` tests of ``reconcile_join``'s ``key``, without making the join's rows.

    A key on ``k`` source rows and ``m`` landed rows is on ``k * m`` rows of the join, so it repeats unless both are
    1. A NULL key matches nothing, so none is in the join. Columns as in ``models.model_tests``.
    """
    def repeats(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).groupBy(key).agg((F.count(F.lit(1)) > 1).alias(name))

    failures = repeats(source, "s").join(repeats(target, "t"), key).agg(F.count_if(F.col("s") | F.col("t")).alias("n"))
    tests = failures.selectExpr("stack(2, 'unique', n, 'not_null', 0L) AS (test, failures)")
    return tests.select(F.lit(model).alias("model"), F.lit(key).alias("column_name"), "test", "failures",
                        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"))


def reconcile_counts(spark: SparkSession, pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """One row per table: ``table_name, source_rows, target_rows``, every row counted.

    Each count is a scalar subquery (a partial count per partition and one
    merge), so no rows are shuffled.
    """
    parts = []
    for name, (source, target) in pairs.items():
        parts.append(spark.range(1).select(
            F.lit(name).alias("table_name"),
            source.select(F.count(F.lit(1))).scalar().alias("source_rows"),
            target.select(F.count(F.lit(1))).scalar().alias("target_rows")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def reconcile_rows(source: DataFrame, target: DataFrame, key: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keys whose landed rows differ from the source's, with a status.

    For each non-NULL key in either table that differs: ``source_rows`` and
    ``target_rows`` (rows with that key) and ``status``:

    * ``missing_in_target``: no landed row;
    * ``missing_in_source``: no source row (deleted at the source);
    * ``changed``: the sets of distinct full rows differ (NULL equals NULL);
    * ``repeated``: the same distinct rows, in different numbers.

    Keys with equal rows and counts give no row. Each table is read once: all rows are
    grouped by every column (NULL equals NULL), and those counts by key.
    """
    columns = list(columns or source.columns)

    def side(df: DataFrame, in_source: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(*columns, F.lit(in_source).alias("__s"), F.lit(1 - in_source).alias("__t"))

    per_row = side(source, 1).unionByName(side(target, 0)).groupBy(*columns).agg(F.sum("__s").alias("__s"), F.sum("__t").alias("__t"))
    per_key = per_row.groupBy(key).agg(
        F.sum("__s").alias("source_rows"), F.sum("__t").alias("target_rows"),
        F.bool_or((F.col("__s") == 0) | (F.col("__t") == 0)).alias("__one_sided"),
        F.bool_or(F.col("__s") != F.col("__t")).alias("__uneven"))
    status = (F.when(F.col("target_rows") == 0, "missing_in_target")
              .when(F.col("source_rows") == 0, "missing_in_source")
              .when(F.col("__one_sided"), "changed")
              .when(F.col("__uneven"), "repeated"))
    return (per_key.select(key, status.alias("status"), "source_rows", "target_rows")
            .where(F.col("status").isNotNull()))


def missed_late_keys(source: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """Source rows the watermark will never load: key at or below it, never landed.

    The watermark is a scalar subquery over the landed keys; the "never landed"
    test is ``not_in`` with NULLs ignored, which compares distinct keys first.
    With no landed key the result is empty. Repeats are kept.
    """
    mark = landed.select(F.max(F.col(key))).scalar()
    below = source.where(F.col(key).isNotNull() & (F.col(key) <= mark))
    return not_in(below, landed, key, key, nulls="ignore")


def value_shared_by_rows(report: DataFrame, column: str) -> DataFrame:
    """A uniqueness test on a report column: values held by more than one report row."""
    return find_duplicates(report, column, nulls="ignore")


def stale_keys(source: DataFrame, landed: DataFrame, key: str, changed_at: str) -> DataFrame:
    """Keys whose latest source change is later than their latest landed change.

    Returns ``key, landed_update, source_update``. Each side is first reduced to
    one row per key (partially on every partition), so the join meets one row
    per key from each side whatever the skew.
    """
    def latest(df: DataFrame, alias: str) -> DataFrame:
        return (df.where(F.col(key).isNotNull()).groupBy(key)
                .agg(F.max(changed_at).alias(alias)))

    joined = latest(source, "source_update").join(latest(landed, "landed_update"), key)
    return (joined.where(F.col("source_update") > F.col("landed_update"))
            .select(key, "landed_update", "source_update"))
