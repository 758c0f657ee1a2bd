"""Loads that keep bad rows out of the landing tables without losing them.

Each new row is judged by the checks that concern single rows. Rows that pass are appended to the landing
table; the others go to a quarantine table with the names of the checks they failed.

The judged batch is written down once before either table is touched, so both get their part of one decision,
even if the source or a referenced table changes meanwhile. The load log marks the batch as unfinished until both parts
are written. After a crash, the next run takes up the rows that are in neither table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators.checks import distinct_keys, parent_key_state
from sluice.operators.ingest import LoadLog, incremental_extract, rows_not_landed, stage_rows, typed_literal
from sluice.operators.suite import row_violates
from sluice.spec import Check, TableSpec

FAILED_CHECKS = "failed_checks"
ROW_CHECKS = ("condition", "not_null", "any_present", "max_length", "not_in")


@dataclass(frozen=True)
class SplitLoad:
    """Audit of one load: rows appended to the landing table and to the quarantine."""

    table_name: str
    landed: int
    quarantined: int


def row_checks(spec: TableSpec) -> list[Check]:
    """The configured checks of a table that concern single rows; duplicates do not."""
    return [c for c in spec.configured_checks() if c.kind in ROW_CHECKS]


def with_failed_checks(df: DataFrame, checks: Iterable[Check], related: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``failed_checks``: the names of the checks that a row fails, in the order given.

    A reference check joins the rows with the related table's distinct keys, once for each check. It follows SQL's NOT IN: a NULL
    among the related keys hides every failure, and a NULL reference fails only if there are no related rows.
    """
    columns, failures = df.columns, []
    for i, check in enumerate(checks):
        if check.kind != "not_in":
            failures.append((check.name, row_violates(check)))
            continue
        if len(check.columns) != 1:
            raise ValueError(f"check {check.name}: a row's reference needs a single column")
        column, parent, parent_column = check.columns[0], related[check.related_table], (check.related_columns or check.columns)[0]
        keys = distinct_keys(parent, [parent_column], f"__parent{i}_")
        key = keys[f"__parent{i}_0"]
        # The hash gives the keys a shuffle of their own, so that a reference held by many rows can be split over tasks.
        df = df.join(keys, (df[column] == key) & (F.xxhash64(df[column]) == F.xxhash64(key)), "left_outer")
        unmatched = F.col(column).isNotNull() & F.col(f"__parent{i}_0").isNull()
        if check.nulls == "sql":
            state = parent_key_state(parent, parent_column)
            unmatched = F.when(state == 1, F.lit(False)).when(state == 0, F.lit(True)).otherwise(unmatched)
        failures.append((check.name, unmatched))
    names = F.array(*[F.when(failed, F.lit(name)) for name, failed in failures]) if failures else F.array().cast("array<string>")
    return df.select(*columns, F.array_compact(names).alias(FAILED_CHECKS))


def load_with_quarantine(source: DataFrame, store, table: str, key: str, checks: Iterable[Check],
                         related: Mapping[str, DataFrame], log: LoadLog, quarantine: str | None = None) -> SplitLoad:
    """Land the new rows that pass ``checks``; put the others into ``quarantine`` (default ``quarantine_<table>``).

    New are the rows above the largest key landed or quarantined so far; without one, all rows, those without a key
    included. Both tables are created when absent. A repeated run adds nothing to either.
    """
    quarantine = quarantine or f"quarantine_{table}"
    present = [t for t in (table, quarantine) if store.exists(t)]
    pending = log.unfinished(table)
    if pending:
        run_id, before = pending
        mark = typed_literal(before, source.schema[key].dataType)
        batch = incremental_extract(source, key, mark)
        for i, name in enumerate(present):
            part = incremental_extract(store.read(name).select(*source.columns), key, mark)
            written = part if i == 0 else written.unionByName(part)
        if present:
            batch = rows_not_landed(batch, written, key)
    else:
        marks = [m for m in (store.max_value(t, key) for t in present) if m[0] is not None]
        mark, before = max(marks, default=(None, None))
        batch = incremental_extract(source, key, mark)
        run_id = log.start(table, before)
    judged = stage_rows(with_failed_checks(batch, checks, related), store, table)
    passed = F.size(FAILED_CHECKS) == 0
    store.append(quarantine, judged.where(~passed))
    store.append(table, judged.where(passed).drop(FAILED_CHECKS))
    counts = judged.agg(F.count_if(passed), F.count_if(~passed)).first()
    log.commit(run_id, table, store.max_value(table, key)[1])
    return SplitLoad(table, *counts)


def quarantined_rows(store, table: str, key: str, table_name: str, quarantine: str | None = None) -> DataFrame:
    """One row for each quarantined row and check it failed: ``table_name``, ``row_key``, ``check_name``."""
    rows = store.read(quarantine or f"quarantine_{table}")
    return rows.select(F.lit(table_name).alias("table_name"), F.col(key).alias("row_key"), F.explode(FAILED_CHECKS).alias("check_name"))
