"""Data-quality checks. Each returns the offending rows (or groups) as a lazy DataFrame.

An empty result means the check passes. Nothing is collected: callers count,
write or inspect the violations as they like, and the report in
``sluice.operators.suite`` turns them into one row per check.

NULL handling follows SQL unless an argument says otherwise:

* duplicate finders group NULL keys together by default (``nulls="group"``), as a
  ``GROUP BY`` does; the unique and consistency tests ignore NULL keys;
* ``not_in`` keeps the ``NOT IN (subquery)`` rule by default (``nulls="sql"``):
  one NULL parent key hides every violation, an empty parent reports every child
  row, and a NULL child key is reported only against an empty parent;
  ``nulls="ignore"`` drops NULL keys on both sides instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.predicates import (all_null, as_column, case_insensitive_key, in_range,
                                         is_not_true, is_true)

_PARENT_KEY = "__parent_key"
#: Unmatched keys that are looked up row by row before any row is shuffled.
_FEW_KEYS = 1000
_COUNT = "n"


def _cols(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)


# --- row checks -------------------------------------------------------------


def check_condition(df: DataFrame, condition: str | Column, allow_null: bool = False) -> DataFrame:
    """Rows for which a validity condition is not true.

    With ``allow_null=True`` a NULL (unknown) result passes and only false fails.
    """
    cond = as_column(condition)
    return df.where(~cond if allow_null else is_not_true(cond))


def rows_matching(df: DataFrame, condition: str | Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows for which the condition is true, optionally projected to ``columns``."""
    out = df.where(is_true(condition))
    return out.select(*columns) if columns else out


def check_range(df: DataFrame, column: str, low, high, low_inclusive: bool = False,
                high_inclusive: bool = True) -> DataFrame:
    """Rows whose value lies outside the range; NULL counts as outside."""
    return df.where(is_not_true(in_range(column, low, high, low_inclusive, high_inclusive)))


def check_any_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is NULL. One present value is enough."""
    return df.where(all_null(*columns))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_max_length(df: DataFrame, column: str, limit: int, keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose string is longer than ``limit`` characters (code points).

    Returns ``keep`` columns plus ``<column>_length``; nothing is truncated, and
    NULL strings never violate.
    """
    length = F.char_length(F.col(column))
    return df.where(length > limit).select(*keep, length.alias(f"{column}_length"))


# --- counts -----------------------------------------------------------------


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row: the number of rows, NULLs and repeats included."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def check_row_count(df: DataFrame, expected: int) -> DataFrame:
    """One row: observed count, expected count and whether they are equal."""
    return df.agg(F.count(F.lit(1)).alias("observed")).select(
        "observed", F.lit(expected).cast("bigint").alias("expected"),
        (F.col("observed") == F.lit(expected)).alias("passed"))


def is_not_empty(df: DataFrame) -> DataFrame:
    """One row, ``passed``: whether the table has at least one row.

    Reads at most one row per partition: a ``limit(1)`` stops early.
    """
    return df.limit(1).agg((F.count(F.lit(1)) > 0).alias("passed"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: ``table_name, column_name, row_count, null_count``.

    All columns are counted in a single pass over the table.
    """
    names = df.columns
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__null_{i}") for i, c in enumerate(names)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', `__null_{i}`" for i, c in enumerate(names))
    return counted.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(names)}, {pairs}) AS (column_name, null_count)",
        "__rows AS row_count",
    ).select("table_name", "column_name", "row_count", F.col("null_count").cast("bigint"))


def untrimmed_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per string column: rows whose value has leading or trailing spaces.

    ``table_name, column_name, row_count, untrimmed_rows``; fixed-width source
    columns and hand-typed names show up here. NULLs are not counted. All
    string columns are counted in a single pass.
    """
    names = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    if not names:
        raise ValueError(f"{table_name} has no string column")
    counted = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`") != F.trim(F.col(f"`{c}`"))).alias(f"__pad_{i}") for i, c in enumerate(names)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', `__pad_{i}`" for i, c in enumerate(names))
    return counted.selectExpr(
        f"'{table_name}' AS table_name", f"stack({len(names)}, {pairs}) AS (column_name, untrimmed_rows)",
        "__rows AS row_count",
    ).select("table_name", "column_name", "row_count", F.col("untrimmed_rows").cast("bigint"))


def approx_distinct_keys(df: DataFrame, column: str, table_name: str, rsd: float = 0.01) -> DataFrame:
    """One row: exact row count and a HyperLogLog++ estimate of distinct non-NULL keys.

    The sketch is merged map-side, so the cost is one scan with no shuffle of rows;
    ``rsd=0.01`` keeps the error near 1%.
    """
    return approx_distinct_keys_of({table_name: (df, column)}, rsd)


def approx_distinct_keys_of(tables: dict, rsd: float = 0.01) -> DataFrame:
    """``approx_distinct_keys`` of several tables, ``{name: (df, key column)}``, as one job.

    The key columns of all tables are stacked under their table name and grouped
    once, so every table costs a scan but the sketches share one aggregate. Keys
    of differing types are replaced by their 64-bit hash, which leaves the
    estimate unchanged.
    """
    types = {df.schema[key].dataType for df, key in tables.values()}

    def key_of(df, key):
        c = F.col(key)
        return c if len(types) == 1 else F.when(c.isNotNull(), F.xxhash64(c))

    stacked = None
    for name, (df, key) in tables.items():
        part = df.select(F.lit(name).alias("table_name"), key_of(df, key).alias("__key"))
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("__key", rsd).cast("double").alias("distinct_estimate"))


# --- duplicates ---------------------------------------------------------------


def find_duplicates(df: DataFrame, columns: str | Sequence[str], nulls: str = "group",
                    collation: str | None = None) -> DataFrame:
    """Values of ``columns`` that occur on more than one row, with their count ``n``.

    ``nulls="group"`` treats NULL as one value (a ``GROUP BY``); ``"ignore"``
    drops rows with a NULL in any of the columns first. The aggregate runs
    partially on each partition before the shuffle, so a value held by a third of
    all rows still moves only one partial count per partition.

    ``collation`` compares string columns under a Spark collation, for example
    ``"UTF8_LCASE_RTRIM"`` to see values as a case- and trailing-space-insensitive
    database does; each group then shows one of its spellings.
    """
    cols = _cols(columns)
    if nulls not in ("group", "ignore"):
        raise ValueError(f"nulls must be 'group' or 'ignore', not {nulls!r}")
    if nulls == "ignore":
        df = df.where(" AND ".join(f"`{c}` IS NOT NULL" for c in cols))
    if collation:
        text = {f.name for f in df.schema.fields if f.dataType.typeName() == "string"}
        keys = [F.collate(F.col(c), collation).alias(c) if c in text else F.col(c) for c in cols]
    else:
        keys = cols
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(_COUNT)).where(F.col(_COUNT) > 1)


def check_unique(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """The unique test: duplicated values, NULLs ignored."""
    return find_duplicates(df, column, nulls="ignore")


def check_consistency(df: DataFrame, column: str | Sequence[str]) -> DataFrame:
    """The consistency check: values that are duplicated and not NULL.

    The distinct count of a grouped column differs from its non-NULL count exactly
    when the value is non-NULL and repeats, so this equals ``check_unique``.
    """
    return find_duplicates(df, column, nulls="ignore")


def repeated_rows(df: DataFrame) -> DataFrame:
    """Whole rows that occur more than once, with ``n``; NULL equals NULL."""
    return find_duplicates(df, df.columns, nulls="group")


def duplicates_ignoring_case(df: DataFrame, column: str, key_name: str | None = None) -> DataFrame:
    """Values that repeat once case and trailing spaces are ignored.

    One row per group with two or more rows: the normalised key, ``n`` rows and
    ``variants``, the distinct exact spellings. NULLs are ignored.
    """
    key_name = key_name or f"{column}_key"
    return (df.where(F.col(column).isNotNull())
            .groupBy(case_insensitive_key(column).alias(key_name))
            .agg(F.count(F.lit(1)).alias(_COUNT), F.count_distinct(column).alias("variants"))
            .where(F.col(_COUNT) > 1))


# --- references ---------------------------------------------------------------


def distinct_keys(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    """The distinct non-NULL values of ``cols``, renamed ``<prefix>0``, ``<prefix>1``, ...

    The distinct runs partially on every partition before its shuffle, so a key
    held by a third of all rows still moves once per partition, and the shuffle
    moves keys, never whole rows.
    """
    names = [f"{prefix}{i}" for i in range(len(cols))]
    keys = df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])
    return keys.where(" AND ".join(f"{n} IS NOT NULL" for n in names)).distinct()


def _match(left: DataFrame, left_cols: list[str], keys: DataFrame, prefix: str) -> Column:
    cond = None
    for i, c in enumerate(left_cols):
        term = left[c] == keys[f"{prefix}{i}"]
        cond = term if cond is None else cond & term
    return cond


def unmatched_keys(child: DataFrame, parent: DataFrame, child_cols: list[str],
                   parent_cols: list[str]) -> DataFrame:
    """Distinct non-NULL child keys (``__key0``...) equal to no non-NULL parent key.

    A join of two distinct key sets: neither side carries whole rows, and neither
    side can be skewed, since every key occurs once. It is written as a left
    outer join keeping the unmatched keys rather than as an anti join, because
    the optimizer would push an anti join below the child's distinct and probe
    every child row instead of every child key.
    """
    child_keys = distinct_keys(child, child_cols, "__key")
    parent_keys = distinct_keys(parent, parent_cols, _PARENT_KEY)
    cond = None
    for i in range(len(child_cols)):
        term = child_keys[f"__key{i}"] == parent_keys[f"{_PARENT_KEY}{i}"]
        cond = term if cond is None else cond & term
    joined = child_keys.join(parent_keys, cond, "left_outer")
    return joined.where(F.col(f"{_PARENT_KEY}0").isNull()).select(
        *[f"__key{i}" for i in range(len(child_cols))])


def _rows_with_keys(df: DataFrame, cols: list[str], keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``: a semi join on the (usually few) keys.

    Up to ``_FEW_KEYS`` keys are looked up where the rows lie, so that no other row is
    shuffled for the join: a column of few values, such as a language, would send most
    of the table to one task. The hash as a further join key gives ``keys`` a shuffle of its own
    instead of the one that made it distinct, without which a hot key's rows could
    not be split over tasks.
    """
    names = [f"__key{i}" for i in range(len(cols))]
    some = keys.limit(_FEW_KEYS + 1).agg(F.collect_list(F.struct(*names))).scalar()
    row_key = F.struct(*[df[c].alias(n) for c, n in zip(cols, names)])
    df = df.where((F.size(some) > _FEW_KEYS) | F.array_contains(some, row_key))
    same_hash = F.xxhash64(*[df[c] for c in cols]) == F.xxhash64(*[keys[n] for n in names])
    return df.join(keys, _match(df, cols, keys, "__key") & same_hash, "left_semi")


def parent_key_state(parent: DataFrame, parent_col: str) -> Column:
    """A scalar subquery: 0 if the parent is empty, 1 if it has a NULL key, else 2."""
    n_rows = F.count(F.lit(1))
    return parent.select(
        F.when(n_rows == 0, F.lit(0)).when(n_rows > F.count(F.col(parent_col)), F.lit(1)).otherwise(F.lit(2))
    ).scalar()


def not_in(child: DataFrame, parent: DataFrame, child_columns: str | Sequence[str],
           parent_columns: str | Sequence[str] | None = None, nulls: str = "sql") -> DataFrame:
    """Child rows whose key is not among the parent's keys; all child columns, repeats kept.

    Keys first: the distinct child keys that match no parent key are found by an
    anti join of two key sets, then the child rows holding those keys are picked
    by a semi join. The child's rows are never shuffled whole, and no null-aware
    broadcast of the parent is needed, however large it is. With ``nulls="sql"``
    the parent's emptiness and NULL-ness is one scalar subquery evaluated once;
    child rows with a NULL key are read through a pushed ``IS NULL`` filter.
    Composite keys support ``nulls="ignore"`` only.
    """
    child_cols = _cols(child_columns)
    parent_cols = _cols(parent_columns) if parent_columns is not None else child_cols
    if len(child_cols) != len(parent_cols):
        raise ValueError("child and parent keys need the same number of columns")
    if nulls not in ("sql", "ignore"):
        raise ValueError(f"nulls must be 'sql' or 'ignore', not {nulls!r}")
    if nulls == "sql" and len(child_cols) != 1:
        raise ValueError("the SQL NULL rule applies to single-column keys; use nulls='ignore'")
    orphans = _rows_with_keys(child, child_cols, unmatched_keys(child, parent, child_cols, parent_cols))
    if nulls == "ignore":
        return orphans
    state = parent_key_state(parent, parent_cols[0])
    null_children = child.where(F.col(child_cols[0]).isNull() & (state == 0))
    return orphans.where(state != 1).unionByName(null_children)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_columns: str | Sequence[str],
                      parent_columns: str | Sequence[str] | None = None, nulls: str = "sql") -> DataFrame:
    """Child rows that reference no parent row (``child.col NOT IN parent.col``)."""
    return not_in(child, parent, child_columns, parent_columns, nulls)


def check_unreferenced(parent: DataFrame, child: DataFrame, parent_columns: str | Sequence[str],
                       child_columns: str | Sequence[str] | None = None, nulls: str = "sql") -> DataFrame:
    """Parent rows that no child row references (``parent.col NOT IN child.col``)."""
    return not_in(parent, child, parent_columns, child_columns, nulls)


def check_missing_children(parent: DataFrame, child: DataFrame, parent_columns: str | Sequence[str],
                           child_columns: str | Sequence[str] | None = None) -> DataFrame:
    """Parent rows with no child row of equal, non-NULL key (outer join semantics).

    A parent row with a NULL key never matches and is always reported. Several
    children of one parent count as one match. Keys first, as in ``not_in``.
    """
    parent_cols = _cols(parent_columns)
    child_cols = _cols(child_columns) if child_columns is not None else parent_cols
    childless = _rows_with_keys(parent, parent_cols, unmatched_keys(parent, child, parent_cols, child_cols))
    any_null = None
    for c in parent_cols:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    return childless.unionByName(parent.where(any_null))


def reference_counts(child: DataFrame, parent: DataFrame, child_column: str, parent_column: str) -> DataFrame:
    """One row: ``child_rows``, ``null_rows`` and ``orphan_rows`` of one reference.

    Orphans are child rows with a non-NULL key equal to no non-NULL parent key.
    The child is first reduced to a row count per key (partially, on each
    partition), and only those counts meet the distinct parent keys.
    """
    per_key = child.groupBy(F.col(child_column).alias("__child_key")).agg(F.count(F.lit(1)).alias("__n"))
    keys = distinct_keys(parent, [parent_column], _PARENT_KEY)
    matched = per_key.join(keys, per_key["__child_key"] == keys[f"{_PARENT_KEY}0"], "left_outer")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("__n"))), F.lit(0)).cast("bigint")

    return matched.agg(
        total(F.lit(True)).alias("child_rows"),
        total(F.col("__child_key").isNull()).alias("null_rows"),
        total(F.col("__child_key").isNotNull() & F.col(f"{_PARENT_KEY}0").isNull()).alias("orphan_rows"),
    )


def _per_key_match_counts(df: DataFrame, cols: list[str], other: DataFrame, other_cols: list[str]) -> DataFrame:
    """Rows of ``df`` per key (``__n``), with ``__matched``: whether ``other`` holds the key.

    ``df`` is grouped on its key first (partially on every partition), so only
    one row per key meets the distinct keys of ``other``.
    """
    names = [f"__key{i}" for i in range(len(cols))]
    per_key = df.groupBy(*[F.col(c).alias(n) for c, n in zip(cols, names)]).agg(F.count(F.lit(1)).alias("__n"))
    keys = distinct_keys(other, other_cols, _PARENT_KEY).withColumn("__matched", F.lit(True))
    cond = None
    for i, n in enumerate(names):
        term = per_key[n] == keys[f"{_PARENT_KEY}{i}"]
        cond = term if cond is None else cond & term
    joined = per_key.join(keys, cond, "left_outer")
    any_null = None
    for n in names:
        any_null = F.col(n).isNull() if any_null is None else any_null | F.col(n).isNull()
    return joined.select("__n", F.coalesce("__matched", F.lit(False)).alias("__matched"),
                         any_null.alias("__null_key"))


def not_in_count(child: DataFrame, parent: DataFrame, child_columns: str | Sequence[str],
                 parent_columns: str | Sequence[str] | None = None, nulls: str = "sql") -> DataFrame:
    """One row, ``observed``: the number of rows ``not_in`` would return.

    Counts without picking rows: a row count per child key, joined with the
    distinct parent keys, summed over the unmatched keys. One grouping of the
    child; its rows are never shuffled.
    """
    child_cols = _cols(child_columns)
    parent_cols = _cols(parent_columns) if parent_columns is not None else child_cols
    counts = _per_key_match_counts(child, child_cols, parent, parent_cols)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("__n"))), F.lit(0)).cast("bigint")

    orphans = total(~F.col("__null_key") & ~F.col("__matched"))
    if nulls == "ignore":
        return counts.agg(orphans.alias("observed"))
    if nulls != "sql" or len(child_cols) != 1:
        raise ValueError("the SQL NULL rule applies to single-column keys; use nulls='ignore'")
    state = parent_key_state(parent, parent_cols[0])
    observed = F.when(state == 1, F.lit(0)).when(state == 0, total(F.lit(True))).otherwise(orphans)
    return counts.agg(observed.cast("bigint").alias("observed"))


def missing_children_count(parent: DataFrame, child: DataFrame, parent_columns: str | Sequence[str],
                           child_columns: str | Sequence[str] | None = None) -> DataFrame:
    """One row, ``observed``: the number of rows ``check_missing_children`` would return."""
    parent_cols = _cols(parent_columns)
    child_cols = _cols(child_columns) if child_columns is not None else parent_cols
    counts = _per_key_match_counts(parent, parent_cols, child, child_cols)
    return counts.agg(F.coalesce(F.sum(F.when(~F.col("__matched"), F.col("__n"))), F.lit(0))
                      .cast("bigint").alias("observed"))
