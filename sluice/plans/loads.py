"""Loads of the film catalogue into landing tables, and reads of the landed state.

Jobs that write work in a landing namespace of their own, placed in the shared
folder of the cluster, and start from copies of the landed tables; they return
what they wrote, read back from the landing table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.schema import schema_diff
from sluice.operators import ingest
from sluice.operators.range_loads import load_job_in_ranges
from sluice.operators.suite import ingest_and_validate, ingest_tables, landed_checks, record_report, run_checks
from sluice.plans.context import landing_store_with, new_landing_store, table
from sluice.sources.catalogue import read_tables
from sluice.sources.stores import CatalogStore, JdbcStore
from sluice.spec import JobSpec, film_job

# --- reading the landed state -------------------------------------------------------------

FILM_SCAN_SQL = "SELECT * FROM film"


def scan_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row and column of the film source, as stored."""
    return table(spark, base_dir, "film")


LANDED_WATERMARKS_SQL = """
SELECT 'raw_actor' AS table_name, max(actor_id) AS watermark FROM raw_actor
UNION ALL SELECT 'raw_film', max(film_id) FROM raw_film
"""


def landed_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high watermark of each landing table: where its next load starts."""
    return ingest.high_watermark(table(spark, base_dir, "raw_actor"), "actor_id", "raw_actor").unionByName(
        ingest.high_watermark(table(spark, base_dir, "raw_film"), "film_id", "raw_film"))


NEW_FILMS_SQL = """
SELECT * FROM film
WHERE (SELECT max(film_id) FROM raw_film) IS NULL OR film_id > (SELECT max(film_id) FROM raw_film)
"""


def new_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film source rows strictly above the landed watermark: what the next load copies."""
    mark, _ = ingest.watermark_value(table(spark, base_dir, "raw_film"), "film_id")
    return ingest.incremental_extract(table(spark, base_dir, "film"), "film_id", mark)


FILM_PAGE_OFFSET = 200
FILM_PAGE_SIZE = 100


def film_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film rows 201 to 300 in ascending film_id order, NULL ids first."""
    return ingest.ordered_page(table(spark, base_dir, "film"), "film_id", FILM_PAGE_OFFSET, FILM_PAGE_SIZE)


FILM_TYPE_OVERRIDES = {"film_id": "string", "release_year": "bigint"}

FILM_WITH_TYPE_OVERRIDES_SQL = """
SELECT CAST(film_id AS VARCHAR) AS film_id, title, description, CAST(release_year AS BIGINT) AS release_year,
       language_id, last_update FROM film
"""


def film_with_type_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film rows with the configured type overrides applied before landing."""
    return ingest.cast_columns(table(spark, base_dir, "film"), FILM_TYPE_OVERRIDES)


def landed_schema_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column-by-column comparison of actor and film with their landing tables."""
    pairs = {name: (table(spark, base_dir, name).schema, table(spark, base_dir, f"raw_{name}").schema)
             for name in ("actor", "film")}
    return schema_diff(spark, pairs)


# --- loads ------------------------------------------------------------------------------


def _incremental_sql(source: str, target: str, key: str) -> str:
    return (f"SELECT * FROM {target} UNION ALL SELECT * FROM {source} "
            f"WHERE (SELECT max({key}) FROM {target}) IS NULL OR {key} > (SELECT max({key}) FROM {target})")


LOAD_FILM_SQL = _incremental_sql("film", "raw_film", "film_id")
LOAD_ACTOR_SQL = _incremental_sql("actor", "raw_actor", "actor_id")


def _load_once_then_repeat(spark: SparkSession, base_dir: str, source_name: str, key: str) -> DataFrame:
    target = f"raw_{source_name}"
    store = landing_store_with(spark, base_dir, [target])
    log = ingest.LoadLog(store)
    source = table(spark, base_dir, source_name)
    ingest.incremental_load(source, store, target, key, log)
    again = ingest.incremental_load(source, store, target, key, log)
    if again.rows_loaded:
        raise RuntimeError(f"a repeated load of {target} appended {again.rows_loaded} rows")
    return store.read(target)


def load_new_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the films above raw_film's watermark to raw_film; return raw_film.

    Runs the load twice to confirm that a repeat appends nothing.
    """
    return _load_once_then_repeat(spark, base_dir, "film", "film_id")


def load_new_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append the actors above raw_actor's watermark to raw_actor; return raw_actor."""
    return _load_once_then_repeat(spark, base_dir, "actor", "actor_id")


FIRST_LOAD_CATEGORY_SQL = "SELECT * FROM category"


def first_load_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """First load of category into a landing table that does not exist yet, then a
    repeat that must add nothing; returns the landing table."""
    store = new_landing_store(spark)
    source = table(spark, base_dir, "category")
    ingest.incremental_load(source, store, "raw_category", "category_id")
    again = ingest.incremental_load(source, store, "raw_category", "category_id")
    if again.rows_loaded:
        raise RuntimeError(f"a repeated load of raw_category appended {again.rows_loaded} rows")
    return store.read("raw_category")


REFRESHED_FILM_SQL = "SELECT * FROM film"


def refresh_landed_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace raw_film with the current film source, atomically for readers."""
    store = landing_store_with(spark, base_dir, ["raw_film"])
    ingest.full_refresh(table(spark, base_dir, "film"), store, "raw_film")
    return store.read("raw_film")


APPENDED_ACTORS_SQL = "SELECT * FROM actor"

APPEND_SPLIT_KEY = 2_000_000


def append_actors_in_two_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Append actor to a new landing table in two writes, creating namespace and table
    on the first: ids up to 2,000,000, then the rest (larger or NULL ids)."""
    store = new_landing_store(spark)
    actor = table(spark, base_dir, "actor")
    low = F.col("actor_id") <= APPEND_SPLIT_KEY
    store.append("raw_actor_copy", actor.where(low))
    store.append("raw_actor_copy", actor.where(~F.coalesce(low, F.lit(False))))
    return store.read("raw_actor_copy")


def _job_audit_sql() -> str:
    parts = []
    for name, key in (("actor", "actor_id"), ("category", "category_id"), ("film", "film_id")):
        landed = f"(SELECT max({key}) FROM raw_{name})" if name != "category" else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{name}' AS table_name, CAST({landed} AS VARCHAR) AS watermark_before, "
            f"CAST(greatest({landed}, (SELECT max({key}) FROM {name})) AS VARCHAR) AS watermark_after, "
            f"(SELECT count(*) FROM {name} WHERE {landed} IS NULL OR {key} > {landed}) AS rows_loaded")
    return "\nUNION ALL ".join(parts)


JOB_AUDIT_SQL = _job_audit_sql()


def run_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load actor, category and film into their landing tables; one audit row each.

    raw_category does not exist before the run and is created.
    """
    job = film_job()
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    sources = read_tables(spark, base_dir, [s.name for s in job.tables])
    audit = ingest_tables(spark, sources, store, job, ingest.LoadLog(store))
    return audit


def _refresh_audit_sql() -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, {before} AS watermark_before, "
        f"(SELECT CAST(max({key}) AS VARCHAR) FROM {name}) AS watermark_after, (SELECT count(*) FROM {name}) AS rows_loaded"
        for name, key, before in (("actor", "actor_id", "(SELECT CAST(max(actor_id) AS VARCHAR) FROM raw_actor)"),
                                  ("category", "category_id", "CAST(NULL AS VARCHAR)"),
                                  ("film", "film_id", "(SELECT CAST(max(film_id) AS VARCHAR) FROM raw_film)")))


REFRESH_AUDIT_SQL = _refresh_audit_sql()


def refresh_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the landing tables of actor, category and film with their current sources; one audit row each."""
    job = film_job()
    # Without strategies of their own, the tables follow the job's: full_refresh.
    job = replace(job, tables=tuple(replace(t, strategy="") for t in job.tables))
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    sources = read_tables(spark, base_dir, [s.name for s in job.tables])
    return ingest_tables(spark, sources, store, job, ingest.LoadLog(store))


def hourly_ingest_and_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly job: land new actor, category and film rows, then count and check
    each landed table; returns the check report."""
    job = film_job()
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    sources = read_tables(spark, base_dir, [s.name for s in job.tables])
    related = read_tables(spark, base_dir, ["film_actor", "languages"])
    _, report = ingest_and_validate(spark, sources, store, job, related, ingest.LoadLog(store))
    return report


# --- backfill -----------------------------------------------------------------------------

BACKFILL_FIRST_RUN = dt.datetime(2026, 4, 1, 1, 0)
BACKFILL_LAST_RUN = dt.datetime(2026, 5, 1, 0, 0)


def backfill_hourly_film_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay a month of hourly film loads against time snapshots of film.

    Runs at every whole hour from 2026-04-01 01:00 to 2026-05-01 00:00; the
    target starts as raw_film. What each run lands is worked out for all of them at once; then every run
    with new rows appends its own, in time order. Returns the target after the last run.
    """
    store = landing_store_with(spark, base_dir, ["raw_film"])
    landed = store.read("raw_film")
    appended = ingest.backfill_hourly(table(spark, base_dir, "film"), landed, "film_id", "last_update",
                                      BACKFILL_FIRST_RUN, BACKFILL_LAST_RUN, run_column="run")
    ingest.append_run_by_run(store, "raw_film", appended, "run")
    return store.read("raw_film")


def _hourly_report_sql() -> str:
    from sluice.plans.reports import report_sql
    job = film_job()
    landed = {
        "raw_actor": "SELECT * FROM raw_actor UNION ALL SELECT * FROM actor WHERE actor_id > "
                     "(SELECT max(actor_id) FROM raw_actor)",
        "raw_category": "SELECT * FROM category",
        "raw_film": "SELECT * FROM raw_film UNION ALL SELECT * FROM film WHERE film_id > "
                    "(SELECT max(film_id) FROM raw_film)",
    }
    prefix = "WITH " + ", ".join(f"landed_{n} AS ({q})" for n, q in landed.items()) + " "
    return report_sql(landed_checks(job), lambda t: f"landed_{t}" if t in landed else t, prefix)


HOURLY_JOB_REPORT_SQL = _hourly_report_sql()


def run_spec(spark: SparkSession, source: str | JdbcStore, spec_yaml: str, landing_dir: str,
             record: bool = True):
    """Run the first job of a YAML job spec: load its tables, then check the landed copies.

    ``source`` is a folder of Parquet tables, or a database: its new rows are then read in ranges of each table's
    key, and the audit has one row a range. Its ``source_schema`` in the spec is left to the store.

    The landing namespace is the spec's ``target_schema``, stored at
    ``landing_dir``. Returns ``(audit, report)``; with ``record`` the report is
    also appended to the namespace's results table.
    """
    job = JobSpec.from_yaml(spec_yaml)[0]
    store = CatalogStore(spark, job.target_schema, location=landing_dir)
    log = ingest.LoadLog(store)
    related_names = sorted({r for s in job.tables for r in s.related_tables})
    if not isinstance(source, str):
        audit = load_job_in_ranges(source, store, job, log)
        landed = {job.landing_name(s.name): store.read(job.landing_name(s.name)) for s in job.tables}
        report = run_checks(landed, landed_checks(job), {name: source.read(name) for name in related_names})
        return audit, record_report(store, report) if record else report
    sources = read_tables(spark, source, [s.name for s in job.tables])
    return ingest_and_validate(spark, sources, store, job, read_tables(spark, source, related_names), log, record=record)
