"""Incremental ingestion by high watermark.

A landing table is appended to, never updated. Each load finds the largest key
already landed (the high watermark), extracts the source rows whose key is
strictly above it and appends them. A first load (no table, an empty table, or
only NULL keys landed) copies every source row, NULL keys included.

Kept on purpose: rows that arrive with a key at or below the watermark (late
keys), and later changes to landed rows, are never copied by an incremental
load. ``full_refresh`` repairs them; ``sluice.operators.reconcile`` shows them.

Loads record their starting watermark in a load log before writing, so a load
that stops halfway is finished by ``resume_load`` without losing or repeating
rows.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.schema import SchemaMismatchError, schema_differences

AUDIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("watermark_before", T.StringType()),
    T.StructField("watermark_after", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
])

LOAD_LOG_TABLE = "_load_log"
LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("watermark_before", T.StringType()),
    T.StructField("watermark_after", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class LoadResult:
    """Audit of one load: the watermarks around it (as text) and the rows appended."""

    table_name: str
    watermark_before: str | None
    watermark_after: str | None
    rows_loaded: int

    def as_row(self) -> tuple:
        return (self.table_name, self.watermark_before, self.watermark_after, self.rows_loaded)


# --- watermark and extract --------------------------------------------------------


def high_watermark(df: DataFrame, key: str, table_name: str | None = None) -> DataFrame:
    """One row: the largest non-NULL key (NULL when there is none).

    Runs as a partial ``max`` on every partition and one tiny final merge.
    """
    out = df.agg(F.max(F.col(key)).alias("watermark"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "watermark")
    return out


def watermark_value(df: DataFrame, key: str):
    """The watermark as a driver-side scalar, and its decimal or ISO text."""
    row = df.agg(F.max(F.col(key)).alias("w"), F.max(F.col(key)).cast("string").alias("t")).first()
    return row["w"], row["t"]


def incremental_extract(source: DataFrame, key: str, watermark) -> DataFrame:
    """Source rows whose key is strictly above ``watermark`` (a value or a column); all rows when it is None.

    The watermark is a typed literal, so the comparison is pushed into the scan
    (Parquet row-group skipping, or the database for JDBC).
    """
    if watermark is None:
        return source
    return source.where(F.col(key) > F.lit(watermark))


def typed_literal(text: str | None, data_type: T.DataType) -> Column | None:
    if text is None:
        return None
    return F.lit(text).cast(data_type)


# --- load log ---------------------------------------------------------------------


class LoadLog:
    """An append-only log of load starts and commits, kept in the landing store.

    A load writes ``started`` with its watermark before it appends and
    ``committed`` afterwards. A ``started`` row without a ``committed`` row marks
    a load that stopped; its recorded watermark is where ``resume_load`` starts.
    """

    def __init__(self, store, table: str = LOAD_LOG_TABLE):
        self.store = store
        self.table = table
        # Loads of several tables may run in threads of one application.
        self._lock = threading.Lock()

    def _write(self, run_id: str, table_name: str, event: str, before: str | None, after: str | None) -> None:
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = self.store.spark.createDataFrame([(run_id, table_name, event, before, after, now)], LOAD_LOG_SCHEMA)
        with self._lock:
            self.store.append(self.table, row)

    def start(self, table_name: str, watermark: str | None) -> str:
        run_id = uuid.uuid4().hex
        self._write(run_id, table_name, "started", watermark, None)
        return run_id

    def commit(self, run_id: str, table_name: str, watermark_after: str | None = None) -> None:
        self._write(run_id, table_name, "committed", None, watermark_after)

    def committed_watermark(self, table_name: str):
        """``(True, watermark text)`` of the latest committed load of ``table_name``.

        ``(False, None)`` when no load has committed, or when a load is still
        unfinished: its rows may be partly landed, so the log cannot vouch for
        the table's maximum until it is resumed.
        """
        if not self.store.exists(self.table) or self.unfinished(table_name) is not None:
            return False, None
        row = (self.store.read(self.table)
               .where((F.col("table_name") == table_name) & (F.col("event") == "committed"))
               .orderBy(F.col("logged_at").desc()).select("watermark_after").first())
        return (True, row["watermark_after"]) if row else (False, None)

    def _unfinished_runs(self, table_name: str) -> DataFrame:
        log = self.store.read(self.table).where(F.col("table_name") == table_name)
        done = log.where("event = 'committed'").select("run_id")
        return log.where("event = 'started'").join(done, "run_id", "left_anti").orderBy("logged_at")

    def unfinished(self, table_name: str):
        """The oldest unfinished run of ``table_name`` as (run_id, watermark text), or None."""
        if not self.store.exists(self.table):
            return None
        row = self._unfinished_runs(table_name).select("run_id", "watermark_before").first()
        return (row["run_id"], row["watermark_before"]) if row else None

    def close_unfinished(self, table_name: str, watermark_after: str | None) -> None:
        """Mark every unfinished run as done, after the table was replaced as a whole."""
        if self.store.exists(self.table):
            for row in self._unfinished_runs(table_name).select("run_id").collect():
                self.commit(row["run_id"], table_name, watermark_after)


# --- loads --------------------------------------------------------------------------


def _check_schema(source: DataFrame, store, table: str) -> None:
    if store.exists(table):
        diffs = schema_differences(source.schema, store.schema(table))
        if diffs:
            raise SchemaMismatchError(table, diffs)


def _observe_and_write(batch: DataFrame, write, table: str, key: str):
    """Write ``batch`` with ``write(table, rows)``; its row count and largest key, seen on the way."""
    obs = Observation(f"load_{uuid.uuid4().hex[:8]}")
    observed = batch.observe(obs, F.count(F.lit(1)).alias("rows"),
                             F.max(F.col(key)).cast("string").alias("max_key"))
    write(table, observed)
    metrics = obs.get
    return int(metrics.get("rows") or 0), metrics.get("max_key")


def _later(a: str | None, b: str | None, data_type: T.DataType, spark: SparkSession) -> str | None:
    """The larger of two watermark texts, compared as ``data_type``."""
    if a is None or b is None:
        return a if b is None else b
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return a if int(a) >= int(b) else b
    row = spark.range(1).select(F.greatest(F.lit(a).cast(data_type), F.lit(b).cast(data_type))
                                .cast("string").alias("w")).first()
    return row["w"]


def incremental_load(source: DataFrame, store, table: str, key: str,
                     log: LoadLog | None = None, watermark_from: str = "table",
                     fix_upper_bound: bool = False) -> LoadResult:
    """Append the source rows above the landed watermark to ``table`` of ``store``.

    Creates the table (with the source schema) when absent, matches columns by
    name and raises ``SchemaMismatchError`` before writing anything if the
    schemas differ. Returns the audit; the row count and the largest appended
    key are observed on the write itself rather than by a second scan.

    ``watermark_from="table"`` reads the watermark as the table's maximum key.
    ``"log"`` takes it from the load log's latest committed load instead, which
    costs a read of a few log rows rather than a scan of the table's key column,
    and falls back to the table when the log cannot vouch for it. It relies on
    this loader being the table's only writer.

    With a ``log``, a load of the same table that stopped halfway is finished
    first (see ``resume_load``), so a scheduled run after a crash loses nothing.

    ``fix_upper_bound`` first reads the source's largest key and loads only keys
    up to it. A source that changes during the load (a database read as many
    parallel transactions) then cannot land a new high key in one partition
    while a lower one is missed in another; the next load starts at the bound.
    """
    _check_schema(source, store, table)
    if log is not None and log.unfinished(table) is not None:
        # A stopped load raised the table's maximum without landing all its
        # rows; finish it first, or its missing rows would fall below the mark.
        resume_load(source, store, table, key, log)
    before, known = None, False
    if watermark_from == "log" and log is not None:
        known, before = log.committed_watermark(table)
    elif watermark_from not in ("table", "log"):
        raise ValueError(f"watermark_from must be 'table' or 'log', not {watermark_from!r}")
    if not known and store.exists(table):
        before = store.max_value(table, key)[1]
    key_type = source.schema[key].dataType
    batch = incremental_extract(source, key, typed_literal(before, key_type))
    if fix_upper_bound:
        bound, _ = watermark_value(source, key)
        if bound is not None:
            within = F.col(key) <= F.lit(bound)
            # Only a first load copies rows without a key; no later one would.
            batch = batch.where(within | F.col(key).isNull() if before is None else within)
    run_id = log.start(table, before) if log else None
    rows, max_key = _observe_and_write(batch, store.append, table, key)
    after = _later(before, max_key, key_type, source.sparkSession)
    if log:
        log.commit(run_id, table, after)
    return LoadResult(table, before, after, rows)


def load_start(store, table: str, key: str, log: LoadLog | None = None):
    """The key above which the next load needs source rows; None when it needs all of them.

    That is the landed maximum, or the watermark that an unfinished load recorded: its partial
    write may have raised the maximum above rows it never landed.
    """
    pending = log.unfinished(table) if log is not None else None
    if pending is None:
        return store.max_value(table, key)[0] if store.exists(table) else None
    if pending[1] is None or not store.exists(table):
        return None
    return store.spark.range(1).select(F.lit(pending[1]).cast(store.schema(table)[key].dataType)).first()[0]


def rows_not_landed(wanted: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """The rows of ``wanted`` that are still to land, when ``landed`` holds part of them.

    Each key lands as often as it occurs in ``wanted``. Rows landed unchanged are left out first; a row
    that changed at the source after it landed still counts for its key, so it does not land again in its
    new form. One shuffle of the rows; those of one key are then compared in order, with repeats as counts.
    """
    columns = wanted.columns
    signed = wanted.withColumn("__n", F.lit(1)).unionByName(landed.select(*columns).withColumn("__n", F.lit(-1)))
    balance = signed.groupBy(*columns).agg(F.sum("__n").alias("__n"))
    same_key = Window.partitionBy(key)
    earlier = same_key.orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    surplus = F.greatest("__n", F.lit(0))
    open_rows = F.greatest(F.sum("__n").over(same_key) - F.coalesce(F.sum(surplus).over(earlier), F.lit(0)), F.lit(0))
    copies = balance.withColumn("__copies", F.least(surplus, open_rows).cast("int")).where("__copies > 0")
    return copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies"))).select(*columns)


def resume_load(source: DataFrame, store, table: str, key: str, log: LoadLog) -> LoadResult | None:
    """Finish a load that stopped after writing part of its rows.

    Starts from the watermark the stopped run recorded, not from the current
    maximum (which the partial write may have raised), and appends the rows of
    that run that are not landed yet (see ``rows_not_landed``). Rows repeated in
    the source are therefore landed exactly as often as they occur, whichever
    part the stopped run wrote; if it stopped before it made the table, all of
    them are. Returns None when no run is unfinished.
    """
    pending = log.unfinished(table)
    if pending is None:
        return None
    run_id, before = pending
    _check_schema(source, store, table)
    key_type = source.schema[key].dataType
    mark = typed_literal(before, key_type)
    wanted = incremental_extract(source, key, mark)
    staged = wanted
    if store.exists(table):
        # Materialise the difference before appending: it reads the table it writes to.
        staged = stage_rows(rows_not_landed(wanted, incremental_extract(store.read(table), key, mark), key), store, table)
    rows, max_key = _observe_and_write(staged, store.append, table, key)
    current = store.max_value(table, key)[1]
    log.commit(run_id, table, current)
    return LoadResult(table, before, current, rows)


def stage_rows(df: DataFrame, store, table: str) -> DataFrame:
    """Write ``df`` beside the store's tables and return it read back.

    Cuts the lineage so that a later write to ``table`` never reads its own
    output; the staged copy lives in the same shared store.
    """
    name = f"_stage_{table}_{uuid.uuid4().hex[:8]}"
    store.append(name, df)
    return store.read(name)


def full_refresh(source: DataFrame, store, table: str, key: str | None = None, log: LoadLog | None = None) -> LoadResult:
    """Replace the landed table with the current source (repairs every drift).

    With ``key``, the audit has the largest keys before and after. With a ``log`` too, the new maximum is
    logged, so that loads which take their watermark from the log go on from there, and loads that
    stopped earlier count as done. A refresh that stops halfway is finished like a stopped load.
    """
    before = store.max_value(table, key)[1] if key is not None and store.exists(table) else None
    logged = log is not None and key is not None
    if logged:
        log.start(table, before)
    rows, after = _observe_and_write(source, store.overwrite, table, key if key is not None else source.columns[0])
    if logged:
        log.close_unfinished(table, after)
    return LoadResult(table, before, after if key is not None else None, rows)


def cast_columns(df: DataFrame, overrides: dict[str, str], safe: bool = False) -> DataFrame:
    """Apply ``{column: type}`` overrides, keeping column order.

    ANSI casts raise on a value that does not fit; ``safe=True`` uses
    ``try_cast`` and yields NULL instead.
    """
    unknown = set(overrides) - set(df.columns)
    if unknown:
        raise ValueError(f"no such columns: {sorted(unknown)}")
    return df.withColumns({
        c: (F.col(c).try_cast(t) if safe else F.col(c).cast(t)) for c, t in overrides.items()
    })


def ordered_page(df: DataFrame, key: str, offset: int, size: int) -> DataFrame:
    """One page in ascending key order, NULL keys first: rows offset+1 .. offset+size.

    For inspection only: Spark keeps offset + size rows per partition in a
    bounded top-k, so deep pages cost more; loads never page.
    """
    return df.orderBy(F.col(key).asc_nulls_first()).offset(offset).limit(size)


# --- backfill -------------------------------------------------------------------------


def backfill_hourly(source: DataFrame, landed: DataFrame, key: str, changed_at: str,
                    first_run: _dt.datetime, last_run: _dt.datetime,
                    every: _dt.timedelta = _dt.timedelta(hours=1), run_column: str | None = None) -> DataFrame:
    """The rows a series of scheduled incremental loads appends to ``landed``.

    With ``run_column``, that column names the run, from 0, that appends each row.

    Run ``h`` (``first_run``, ``first_run + every``, ... ``last_run``) sees the
    snapshot of source rows with ``changed_at < h`` and appends the snapshot rows
    whose key is above the watermark left by the runs before it (every snapshot
    row while there is no watermark yet).

    The runs are replayed as one set-based plan instead of one job per run. A
    row first appears in the snapshot of run ``r = first run after changed_at``.
    The watermark before run ``r`` is the running maximum, in run order, of the
    landed keys and of the keys of every earlier snapshot, because the largest
    key of a snapshot is always either appended or already below the watermark.
    That running maximum is a window over one row per run, a table whose size is
    bounded by the number of runs, so it is broadcast to the rows. Each source
    row is then kept when its key is above the watermark of its first run. NULL
    keys land only while there is no watermark, once per such run.
    """
    step = int(every.total_seconds())
    n_runs = int((last_run - first_run).total_seconds()) // step + 1
    first_ts = F.lit(first_run.isoformat(sep=" ")).cast("timestamp_ntz")
    # Index of the first run whose snapshot holds the row: floor((t - first)/step) + 1,
    # at least run 0. Rows changed at or after the last run never appear.
    offset = F.timestamp_diff("MICROSECOND", first_ts, F.col(changed_at).cast("timestamp_ntz"))
    run_index = F.greatest(F.lit(0), F.floor(offset / F.lit(step * 1_000_000)) + 1).cast("int")
    # A row without a time of change is in no snapshot.
    rows = source.where(F.col(changed_at).isNotNull()).withColumn("__run", run_index).where(F.col("__run") < n_runs)

    # Largest key first seen at each run; one row per run, so bounded by n_runs.
    per_run = rows.groupBy("__run").agg(F.max(F.col(key)).alias("__run_max"))
    landed_max = landed.select(F.max(F.col(key))).scalar()
    runs = rows.sparkSession.range(n_runs).select(F.col("id").cast("int").alias("__run"))
    in_order = Window.orderBy("__run")
    marks = (runs.join(per_run, "__run", "left")
             .withColumn("__seen_max", F.max("__run_max").over(
                 in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("__mark_before", F.greatest(landed_max, F.lag("__seen_max").over(in_order)))
             .select("__run", "__mark_before"))
    marked = rows.join(F.broadcast(marks), "__run")

    keyed = marked.where(F.col(key).isNotNull() & (
        F.col("__mark_before").isNull() | (F.col(key) > F.col("__mark_before"))))
    # NULL keys land at every run from their first one while no watermark exists;
    # those runs form a prefix ending at last_open.
    last_open = marks.where(F.col("__mark_before").isNull()).select(F.max("__run")).scalar()
    nulls = (marked.where(F.col(key).isNull() & F.col("__mark_before").isNull())
             .withColumn("__copy", F.explode(F.sequence(F.col("__run"), last_open)))
             .withColumn("__run", F.col("__copy")).drop("__copy"))
    appended = keyed.unionByName(nulls).drop("__mark_before")
    return appended.withColumnRenamed("__run", run_column) if run_column else appended.drop("__run")


def append_run_by_run(store, table: str, rows: DataFrame, run_column: str) -> int:
    """Append the rows of each run to ``table``, in order; returns how many runs had rows.

    ``rows`` come from ``backfill_hourly``, so there are at most as many writes as runs.
    """
    staged = stage_rows(rows, store, table)
    runs = sorted(r[0] for r in staged.select(run_column).distinct().collect())
    for run in runs:
        store.append(table, staged.where(F.col(run_column) == run).drop(run_column).coalesce(1))
    return len(runs)
