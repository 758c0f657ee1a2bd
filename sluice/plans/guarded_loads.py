"""Film catalogue loads with a guard: quarantine for bad rows, bounded reads of a database, running key counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.ingest import LoadLog
from sluice.operators.key_counts import load_and_track_duplicates
from sluice.operators.quarantine import load_with_quarantine, quarantined_rows, row_checks
from sluice.operators.range_loads import load_job_in_ranges
from sluice.plans.context import landing_store_with
from sluice.sources.catalogue import read_tables
from sluice.sources.stores import ParquetStore
from sluice.spec import film_job

_KEYS = {"actor": "actor_id", "category": "category_id", "film": "film_id"}


def _new_rows_sql(name: str) -> str:
    """The source rows that the next load takes, as a query."""
    if name == "category":
        return "SELECT * FROM category"
    key, mark = _KEYS[name], f"(SELECT max({_KEYS[name]}) FROM raw_{name})"
    return f"SELECT * FROM {name} WHERE {mark} IS NULL OR {key} > {mark}"


QUARANTINED_ROWS_SQL = f"""
WITH new_actor AS ({_new_rows_sql("actor")}), new_category AS ({_new_rows_sql("category")}), new_film AS ({_new_rows_sql("film")})
SELECT 'actor' AS table_name, actor_id AS row_key, 'integrity' AS check_name FROM new_actor
WHERE actor_id NOT IN (SELECT actor_id FROM film_actor)
UNION ALL SELECT 'actor', actor_id, 'characteristics' FROM new_actor WHERE first_name IS NULL AND last_name IS NULL
UNION ALL SELECT 'category', category_id, 'characteristics' FROM new_category WHERE name IS NULL
UNION ALL SELECT 'film', film_id, 'integrity' FROM new_film WHERE language_id NOT IN (SELECT language_id FROM languages)
UNION ALL SELECT 'film', film_id, 'characteristics' FROM new_film
WHERE release_year IS NULL OR release_year <= 1900 OR release_year > 2024
"""


def quarantine_film_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the new actors, categories and films that pass their row checks; report why the others are in quarantine.

    Runs the loads twice to confirm that a repeat moves no row.
    """
    job = film_job()
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    log = LoadLog(store)
    related = read_tables(spark, base_dir, sorted({r for t in job.tables for r in t.related_tables}))
    sources = read_tables(spark, base_dir, [t.name for t in job.tables])
    for repeat in (False, True):
        for spec in job.tables:
            result = load_with_quarantine(sources[spec.name], store, job.landing_name(spec.name), spec.cursor,
                                          row_checks(spec), related, log)
            if repeat and result.landed + result.quarantined and store.max_value(job.landing_name(spec.name), spec.cursor)[0] is not None:
                raise RuntimeError(f"a repeated load of {spec.name} moved rows")
    return reduce(DataFrame.unionByName, [quarantined_rows(store, job.landing_name(t.name), t.cursor, t.name) for t in job.tables])


def _range_audit_sql() -> str:
    parts = []
    for name, key in _KEYS.items():
        landed = f"(SELECT max({key}) FROM raw_{name})" if name != "category" else "NULL"
        parts.append(f"""
SELECT '{name}' AS table_name, range_no, above_key, upto_key,
       (SELECT count(*) FROM {name} WHERE CASE WHEN range_no = 0 THEN {key} IS NULL ELSE {key} > above_key AND {key} <= upto_key END) AS rows_loaded
FROM (SELECT k AS range_no, CASE WHEN k > 0 THEN l + (k - 1) * (m - l) // 8 END AS above_key, CASE WHEN k > 0 THEN l + k * (m - l) // 8 END AS upto_key
      FROM (SELECT max({key}) AS m, coalesce({landed}, min({key}) - 1) AS l, {landed} IS NULL AS is_first FROM {name}), range(9) r(k)
      WHERE CASE WHEN k = 0 THEN is_first ELSE m > l END)""")
    return "SELECT table_name, CAST(range_no AS INT) AS range_no, above_key, upto_key, rows_loaded FROM (" + " UNION ALL ".join(parts) + ") WHERE rows_loaded > 0"


RANGE_AUDIT_SQL = _range_audit_sql()


def load_film_job_in_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the new actors, categories and films as from a database: by ranges of their keys, with one audit row a range."""
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    return load_job_in_ranges(ParquetStore(spark, base_dir, suffix=".parquet"), store, film_job(), LoadLog(store))


def _duplicates_sql() -> str:
    parts = []
    for name, key in _KEYS.items():
        landed = f"SELECT {key}, 1 AS before FROM raw_{name} UNION ALL " if name != "category" else ""
        parts.append(f"SELECT 'raw_{name}' AS table_name, {key} AS row_key, CAST(sum(before) AS BIGINT) AS rows_before, count(*) AS rows_after "
                     f"FROM ({landed}SELECT {key}, 0 AS before FROM ({_new_rows_sql(name)})) GROUP BY {key} HAVING count(*) > 1")
    return "\nUNION ALL ".join(parts)


TRACKED_DUPLICATES_SQL = _duplicates_sql()


def track_film_job_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the new actors, categories and films, and report every landed key with more than one row, from running counts."""
    job = film_job()
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    log, sources = LoadLog(store), read_tables(spark, base_dir, [t.name for t in job.tables])
    return reduce(DataFrame.unionByName, [
        load_and_track_duplicates(sources[t.name], store, job.landing_name(t.name), t.cursor, log) for t in job.tables])
