"""Clean copies of related tables: unique keys, valid rows, and references that hold."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.predicates import is_true
from sluice.operators.checks import distinct_keys
from sluice.operators.latest import latest_rows

CLEANING_REPORT_SCHEMA = ("table_name STRING, rows_in BIGINT, null_key BIGINT, repeated BIGINT, invalid BIGINT, "
                          "orphaned BIGINT, rows_out BIGINT")


@dataclass(frozen=True)
class CleaningRule:
    """A table's key, the condition that its rows must meet, and the columns that refer to the first column of other tables."""

    key: tuple[str, ...]
    condition: str | None = None
    references: Mapping[str, str] = field(default_factory=dict)


def clean_tables(tables: Mapping[str, DataFrame], rules: Mapping[str, CleaningRule], store, changed_at: str) -> DataFrame:
    """Publish a clean copy of every table in ``rules``, in that order, and report why rows were removed.

    A row goes for the first reason that applies: a NULL in its key (``null_key``), a later row of its key
    (``repeated``), a condition that is not true (``invalid``), or a reference to a row that the clean copy of
    another table lacks (``orphaned``). Tables must come after those that they refer to.
    """
    report = []
    for name, rule in rules.items():
        df = tables[name]
        has_key = " AND ".join(f"`{k}` IS NOT NULL" for k in rule.key)
        rows_in, with_key = df.agg(F.count(F.lit(1)), F.count_if(F.expr(has_key))).first()
        valid = is_true(rule.condition) if rule.condition else F.lit(True)
        orphaned = F.lit(False)
        judged = latest_rows(df, rule.key, changed_at)
        for i, (column, other) in enumerate(rule.references.items()):
            parent = store.read(other)
            keys = distinct_keys(parent, parent.columns[:1], f"__parent{i}_")
            known = keys[f"__parent{i}_0"]
            # The hash gives the keys a shuffle of their own, so that a much-used reference can be split over tasks.
            judged = judged.join(keys, (F.col(column) == known) & (F.xxhash64(column) == F.xxhash64(known)), "left")
            orphaned = orphaned | (F.col(column).isNotNull() & F.col(f"__parent{i}_0").isNull())
        seen = Observation()
        judged = judged.withColumns({"__valid": valid, "__orphaned": orphaned}).observe(
            seen, F.count(F.lit(1)).alias("unique"), F.count_if(F.expr("NOT __valid")).alias("invalid"),
            F.count_if(F.expr("__valid AND __orphaned")).alias("orphaned"))
        store.overwrite(name, judged.where("__valid AND NOT __orphaned").select(*df.columns))
        unique, invalid, lost = (seen.get[c] for c in ("unique", "invalid", "orphaned"))
        report.append((name, rows_in, rows_in - with_key, with_key - unique, invalid, lost, unique - invalid - lost))
    return store.spark.createDataFrame(report, CLEANING_REPORT_SCHEMA)
