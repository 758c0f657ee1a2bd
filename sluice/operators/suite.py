"""Check suites and the load-and-validate job.

``run_checks`` evaluates a list of ``Check`` specs and returns the report:

    table_name STRING, check_name STRING, severity STRING, observed BIGINT, status STRING

``observed`` is the number of violating rows, the number of value groups for
duplicate checks, or the row count for ``row_count``. ``status`` is ``pass``
when nothing was observed or the severity is ``info``, else ``warn`` for a
warning and ``fail`` for an error.

The report shares work between checks: all row-level checks of one table are a
single aggregate (one scan, one ``count_if`` per check), and all duplicate and
reference checks on one key of a table share one grouping of it. Reference
checks join those per-key counts with the related table's distinct keys, so no
row is shuffled whole. Nothing is collected; the report is one lazy DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.predicates import all_null, as_column, is_not_true
from sluice.functions.schema import SchemaMismatchError, schema_differences
from sluice.operators.checks import distinct_keys, parent_key_state
from sluice.operators.ingest import AUDIT_SCHEMA, LoadLog, cast_columns, full_refresh, incremental_load
from sluice.spec import Check, JobSpec

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "_check_results"

ROW_KINDS = ("row_count", "condition", "not_null", "any_present", "max_length")
KEY_KINDS = ("duplicates", "unique", "not_in", "missing_children")


class CheckFailed(RuntimeError):
    """Raised by ``raise_on_failure`` when an error-level check fails."""


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def row_violates(check: Check) -> Column:
    """Whether a row breaks a check that looks at one row at a time (NULL counts as no)."""
    if check.kind == "condition":
        return ~as_column(check.condition) if check.allow_null else is_not_true(check.condition)
    if check.kind == "not_null":
        return F.col(check.columns[0]).isNull()
    if check.kind == "any_present":
        return all_null(*check.columns)
    if check.kind == "max_length":
        return F.char_length(F.col(check.columns[0])) > check.limit
    raise ValueError(f"not a row check: {check.kind}")


def _row_measure(check: Check) -> Column:
    return F.count(F.lit(1)) if check.kind == "row_count" else F.count_if(row_violates(check))


def _stacked(table_name: str, measured: DataFrame, checks: list[Check], names: list[str]) -> DataFrame:
    args = ", ".join(f"{_sql_text(c.name)}, {_sql_text(c.severity)}, `{n}`" for c, n in zip(checks, names))
    return measured.selectExpr(
        f"{_sql_text(table_name)} AS table_name",
        f"stack({len(checks)}, {args}) AS (check_name, severity, observed)")


def _row_checks(table_name: str, df: DataFrame, checks: list[Check]) -> DataFrame:
    names = [f"__m{i}" for i in range(len(checks))]
    measured = df.agg(*[_row_measure(c).alias(n) for c, n in zip(checks, names)])
    return _stacked(table_name, measured, checks, names)


def _key_checks(table_name: str, df: DataFrame, columns: tuple[str, ...], checks: list[Check],
                related: Mapping[str, DataFrame]) -> DataFrame:
    """All duplicate and reference checks of one table on one key, from one grouping.

    The table is grouped once on the key (partially on every partition), giving
    one row count per key. Duplicate checks count keys with more than one row;
    each reference check joins those per-key counts with the related table's
    distinct keys and sums the counts of unmatched keys. No row of the table is
    shuffled whole, and a hot key is one row after the partial aggregate.
    """
    names = [f"__key{i}" for i in range(len(columns))]
    per_key = df.groupBy(*[F.col(c).alias(n) for c, n in zip(columns, names)]).agg(
        F.count(F.lit(1)).alias("__n"))
    present = F.lit(True)
    for n in names:
        present = present & F.col(n).isNotNull()

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("__n"))), F.lit(0))

    measures = []
    for j, check in enumerate(checks):
        if check.kind == "duplicates":
            measures.append(F.count_if(F.col("__n") > 1))
        elif check.kind == "unique":
            measures.append(F.count_if((F.col("__n") > 1) & present))
        else:
            other = related[check.related_table]
            other_cols = list(check.related_columns or check.columns)
            prefix = f"__p{j}_"
            keys = distinct_keys(other, other_cols, prefix).withColumn(f"__m{j}", F.lit(True))
            cond = None
            for i, n in enumerate(names):
                term = per_key[n] == keys[f"{prefix}{i}"]
                cond = term if cond is None else cond & term
            per_key = per_key.join(keys, cond, "left_outer").drop(*[f"{prefix}{i}" for i in range(len(names))])
            matched = F.coalesce(F.col(f"__m{j}"), F.lit(False))
            if check.kind == "missing_children":
                measures.append(total(~matched))
            elif check.nulls == "ignore":
                measures.append(total(present & ~matched))
            elif len(names) > 1:
                raise ValueError(f"check {check.name}: the SQL NULL rule applies to single-column keys; use nulls='ignore'")
            else:
                state = parent_key_state(other, other_cols[0])
                measures.append(F.when(state == 1, F.lit(0)).when(state == 0, total(F.lit(True)))
                                .otherwise(total(present & ~matched)))
    labels = [f"__c{j}" for j in range(len(checks))]
    measured = per_key.agg(*[m.cast("bigint").alias(label) for m, label in zip(measures, labels)])
    return _stacked(table_name, measured, checks, labels)


def with_status(report: DataFrame) -> DataFrame:
    """Add ``status`` to (table_name, check_name, severity, observed) rows."""
    status = (F.when((F.col("observed") == 0) | (F.col("severity") == "info"), "pass")
              .when(F.col("severity") == "warning", "warn").otherwise("fail"))
    return report.select("table_name", "check_name", "severity",
                         F.col("observed").cast("bigint").alias("observed"), status.alias("status"))


def run_checks(tables: Mapping[str, DataFrame], checks: Iterable[Check],
               related: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``checks`` over ``tables`` and return the report.

    ``related`` supplies tables that checks reference (parents of an integrity
    check); a name missing there is looked up in ``tables``.
    """
    related = {**tables, **(related or {})}
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    parts = []
    for table_name, table_checks in by_table.items():
        df = tables[table_name]
        row_level = [c for c in table_checks if c.kind in ROW_KINDS]
        if row_level:
            parts.append(_row_checks(table_name, df, row_level))
        keyed: dict[tuple, list[Check]] = {}
        for c in table_checks:
            if c.kind in KEY_KINDS:
                keyed.setdefault(tuple(c.columns), []).append(c)
            elif c.kind not in ROW_KINDS:
                raise ValueError(f"unknown check kind {c.kind!r}")
        for columns, group in keyed.items():
            parts.append(_key_checks(table_name, df, columns, group, related))
    if not parts:
        raise ValueError("no checks to run")
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return with_status(report)


def raise_on_failure(report: DataFrame) -> DataFrame:
    """Raise ``CheckFailed`` if any error-level check failed; else return the report.

    Collects only the failing report rows, a handful at most.
    """
    failed = report.where("status = 'fail'").select("table_name", "check_name", "observed").collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.check_name}={r.observed}" for r in failed)
        raise CheckFailed(f"failed checks: {detail}")
    return report


# --- loading a job ------------------------------------------------------------------


def validate_job_schemas(sources: Mapping[str, DataFrame], store, job: JobSpec) -> None:
    """Raise ``SchemaMismatchError`` for the first table whose landing schema differs.

    Runs before any table is written, so a mismatch anywhere writes nothing.
    """
    for spec in job.tables:
        target = job.landing_name(spec.name)
        if store.exists(target):
            diffs = schema_differences(sources[spec.name].schema, store.schema(target))
            if diffs:
                raise SchemaMismatchError(target, diffs)


def ingest_tables(spark: SparkSession, sources: Mapping[str, DataFrame], store, job: JobSpec,
                  load_log: LoadLog | None = None, parallelism: int | None = None) -> DataFrame:
    """Load every table of ``job`` into its landing table; one audit row per table.

    Each table loads on its own key. Tables whose strategy is ``full_refresh``
    are replaced instead. The tables load as concurrent Spark jobs, at most
    ``parallelism`` at a time (default: every table, up to 8), so the scheduler
    can fill the cluster with small tables while a large one loads.
    """
    if parallelism is None:
        parallelism = min(len(job.tables), 8)
    sources = {spec.name: cast_columns(sources[spec.name], spec.casts) if spec.casts else sources[spec.name]
               for spec in job.tables}
    validate_job_schemas(sources, store, job)
    if hasattr(store, "ensure_namespace"):
        store.ensure_namespace()

    def load(spec):
        target = job.landing_name(spec.name)
        source = sources[spec.name]
        if job.strategy_of(spec.name) == "full_refresh":
            return (spec.name, *full_refresh(source, store, target, spec.cursor, load_log).as_row()[1:])
        return (spec.name, *incremental_load(source, store, target, spec.cursor, load_log).as_row()[1:])

    if parallelism > 1:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            rows = list(pool.map(load, job.tables))
    else:
        rows = [load(spec) for spec in job.tables]
    for row in rows:
        log.info("loaded %s: %s -> %s, %s rows", *row)
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def landed_checks(job: JobSpec) -> list[Check]:
    """Monitor and configured checks of every landed table of ``job``."""
    checks = []
    for spec in job.tables:
        landed = job.landing_name(spec.name)
        checks.extend(spec.monitor_checks(table=landed))
        checks.extend(spec.configured_checks("error", table=landed))
    return checks


def record_report(store, report: DataFrame, table: str = CHECK_RESULTS_TABLE) -> DataFrame:
    """Append a report, stamped with the time it was taken, to a results table.

    The report is computed once, by this write, and read back from the table, so
    later reads do not rerun the checks. Returns the rows written.
    """
    run_id = uuid.uuid4().hex
    stamped = report.select(F.lit(run_id).alias("run_id"),
                            F.lit(_now_text()).cast("timestamp_ntz").alias("checked_at"), "*")
    store.append(table, stamped)
    return store.read(table).where(F.col("run_id") == run_id).drop("run_id", "checked_at")


def _now_text() -> str:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")


def ingest_and_validate(spark: SparkSession, sources: Mapping[str, DataFrame], store, job: JobSpec,
                        related: Mapping[str, DataFrame], load_log: LoadLog | None = None,
                        record: bool = False, fail_on_error: bool = False):
    """Load every table of ``job``, then count and check each landed table.

    Returns ``(audit, report)``. Checks run on the landed copies; the tables
    they reference are taken from ``related`` (normally the sources). With
    ``record`` the report is appended to the store's results table (and read
    back from it); with ``fail_on_error`` a failed error-level check raises
    ``CheckFailed`` after the loads are done.
    """
    audit = ingest_tables(spark, sources, store, job, load_log)
    landed = {job.landing_name(s.name): store.read(job.landing_name(s.name)) for s in job.tables}
    report = run_checks(landed, landed_checks(job), related)
    if record:
        report = record_report(store, report)
    if fail_on_error:
        raise_on_failure(report)
    return audit, report
