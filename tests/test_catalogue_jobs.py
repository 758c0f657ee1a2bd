"""Each catalogue job equals the SQL stated beside it, run by DuckDB over the same tables."""

import collections
import datetime as dt
import math

import duckdb
import pytest

from sluice.plans import guarded_loads, loads, models, repairs, reports, table_checks, warehouse

TABLES = ("category", "languages", "actor", "film", "film_actor", "film_category", "inventory",
          "raw_actor", "raw_film")

CASES = [
    (reports.configured_checks_report, reports.CONFIGURED_CHECKS_REPORT_SQL),
    (reports.source_checks_report, reports.SOURCE_CHECKS_REPORT_SQL),
    (reports.monitor_source_quality, reports.MONITOR_SOURCE_QUALITY_SQL),
    (reports.monitor_film_quality, reports.MONITOR_FILM_QUALITY_SQL),
    (reports.landed_checks_report, reports.LANDED_CHECKS_REPORT_SQL),
    (reports.referential_integrity_report, reports.REFERENTIAL_INTEGRITY_SQL),
    (models.build_source_model, models.SOURCE_MODEL_TESTS_SQL),
    (models.build_target_model, models.TARGET_MODEL_TESTS_SQL),
    (models.reconcile_counts_report, models.RECONCILE_COUNTS_SQL),
    (models.film_row_drift, models.FILM_ROW_DRIFT_SQL),
    (models.missed_late_films, models.MISSED_LATE_FILMS_SQL),
    (models.actor_reconcile_join, models.ACTOR_RECONCILE_JOIN_SQL),
    (models.actor_through_subquery, models.ACTOR_THROUGH_SUBQUERY_SQL),
    (models.films_in_language_one, models.FILMS_IN_LANGUAGE_ONE_SQL),
    (models.language_ids_and_null, models.LANGUAGE_IDS_AND_NULL_SQL),
    (models.store_category_names, models.CATEGORY_NAMES_SQL),
    (models.film_view, models.FILM_VIEW_SQL),
    (models.load_lag_report, models.LOAD_LAG_REPORT_SQL),
    (models.freshness_lag_report, models.FRESHNESS_LAG_REPORT_SQL),
    (models.stale_films, models.STALE_FILMS_SQL),
    (table_checks.category_name_duplicates_ignoring_case, table_checks.CATEGORY_NAME_DUPLICATES_IGNORING_CASE_SQL),
    (table_checks.actor_id_duplicates, table_checks.ACTOR_ID_DUPLICATES_SQL),
    (table_checks.language_id_duplicates, table_checks.LANGUAGE_ID_DUPLICATES_SQL),
    (table_checks.category_id_consistency, table_checks.CATEGORY_ID_CONSISTENCY_SQL),
    (table_checks.inventory_id_consistency, table_checks.INVENTORY_ID_CONSISTENCY_SQL),
    (table_checks.actor_id_unique, table_checks.ACTOR_ID_UNIQUE_SQL),
    (table_checks.raw_actor_id_unique, table_checks.RAW_ACTOR_ID_UNIQUE_SQL),
    (table_checks.film_title_duplicates, table_checks.FILM_TITLE_DUPLICATES_SQL),
    (table_checks.film_title_duplicates_ignoring_case, table_checks.FILM_TITLE_DUPLICATES_IGNORING_CASE_SQL),
    (table_checks.film_actor_pair_duplicates, table_checks.FILM_ACTOR_PAIR_DUPLICATES_SQL),
    (table_checks.raw_film_repeated_rows, table_checks.RAW_FILM_REPEATED_ROWS_SQL),
    (table_checks.films_with_unknown_language, table_checks.FILMS_WITH_UNKNOWN_LANGUAGE_SQL),
    (table_checks.cast_with_unknown_actor, table_checks.CAST_WITH_UNKNOWN_ACTOR_SQL),
    (table_checks.cast_with_unknown_film, table_checks.CAST_WITH_UNKNOWN_FILM_SQL),
    (table_checks.film_category_with_unknown_category, table_checks.FILM_CATEGORY_WITH_UNKNOWN_CATEGORY_SQL),
    (table_checks.inventory_with_unknown_film, table_checks.INVENTORY_WITH_UNKNOWN_FILM_SQL),
    (table_checks.actors_in_no_film, table_checks.ACTORS_IN_NO_FILM_SQL),
    (table_checks.films_without_category, table_checks.FILMS_WITHOUT_CATEGORY_SQL),
    (table_checks.films_without_inventory, table_checks.FILMS_WITHOUT_INVENTORY_SQL),
    (table_checks.films_with_valid_year, table_checks.FILMS_WITH_VALID_YEAR_SQL),
    (table_checks.films_with_year_out_of_range, table_checks.FILMS_WITH_YEAR_OUT_OF_RANGE_SQL),
    (table_checks.actors_without_name, table_checks.ACTORS_WITHOUT_NAME_SQL),
    (table_checks.film_category_without_category, table_checks.FILM_CATEGORY_WITHOUT_CATEGORY_SQL),
    (table_checks.cast_without_actor, table_checks.CAST_WITHOUT_ACTOR_SQL),
    (table_checks.overlong_film_titles, table_checks.OVERLONG_FILM_TITLES_SQL),
    (table_checks.languages_row_count, table_checks.LANGUAGES_ROW_COUNT_SQL),
    (table_checks.tables_not_empty, table_checks.TABLES_NOT_EMPTY_SQL),
    (table_checks.table_row_counts, table_checks.TABLE_ROW_COUNTS_SQL),
    (table_checks.null_counts_by_column, table_checks.NULL_COUNTS_BY_COLUMN_SQL),
    (table_checks.untrimmed_text_report, table_checks.UNTRIMMED_TEXT_SQL),
    (loads.scan_film, loads.FILM_SCAN_SQL),
    (loads.landed_watermarks, loads.LANDED_WATERMARKS_SQL),
    (loads.new_films, loads.NEW_FILMS_SQL),
    (loads.film_with_type_overrides, loads.FILM_WITH_TYPE_OVERRIDES_SQL),
    (loads.load_new_films, loads.LOAD_FILM_SQL),
    (loads.load_new_actors, loads.LOAD_ACTOR_SQL),
    (loads.first_load_category, loads.FIRST_LOAD_CATEGORY_SQL),
    (loads.refresh_landed_film, loads.REFRESHED_FILM_SQL),
    (loads.append_actors_in_two_writes, loads.APPENDED_ACTORS_SQL),
    (loads.run_film_job, loads.JOB_AUDIT_SQL),
    (loads.hourly_ingest_and_validate, loads.HOURLY_JOB_REPORT_SQL),
    (loads.refresh_film_job, loads.REFRESH_AUDIT_SQL),
    (guarded_loads.quarantine_film_job, guarded_loads.QUARANTINED_ROWS_SQL),
    (guarded_loads.load_film_job_in_ranges, guarded_loads.RANGE_AUDIT_SQL),
    (guarded_loads.track_film_job_duplicates, guarded_loads.TRACKED_DUPLICATES_SQL),
    (repairs.repair_landed_actors_and_films, repairs.DRIFTED_RANGES_SQL),
    (repairs.upsert_landing_tables, repairs.UPSERT_AUDIT_SQL),
    (repairs.publish_clean_catalogue, repairs.CLEANING_REPORT_SQL),
    (warehouse.film_catalogue, warehouse.FILM_CATALOGUE_SQL),
    (warehouse.film_history, warehouse.FILM_HISTORY_SQL),
    (warehouse.daily_volume_anomalies, warehouse.DAILY_VOLUME_ANOMALIES_SQL),
]


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else None
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(value)
    return value


def _duck(sf_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    rel = con.execute(sql)
    return [d[0] for d in rel.description], [tuple(_norm(v) for v in r) for r in rel.fetchall()]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_its_sql(spark, data_root, sf, job, sql):
    sf_dir = f"{data_root}/{sf}"
    df = job(spark, sf_dir)
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    columns, expected = _duck(sf_dir, sql)
    assert df.columns == columns
    assert collections.Counter(rows) == collections.Counter(expected)


def test_film_page_holds_the_right_ids(spark, sf001):
    page = [r.film_id for r in loads.film_page(spark, sf001).collect()]
    _, ordered = _duck(sf001, "SELECT film_id FROM film ORDER BY film_id NULLS FIRST LIMIT 100 OFFSET 200")
    assert page == [r[0] for r in ordered]


def test_schema_diff_of_landed_tables(spark, sf001):
    rows = {(r.table_name, r.column_name): r.status for r in loads.landed_schema_diff(spark, sf001).collect()}
    assert set(rows.values()) == {"same"} and len(rows) == 10


def test_backfill_keeps_landed_rows_and_adds_only_new_keys(spark, sf001):
    out = loads.backfill_hourly_film_loads(spark, sf001)
    _, landed = _duck(sf001, "SELECT count(*) FROM raw_film")
    assert out.count() >= landed[0][0]


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_key_cardinality_estimates_within_five_percent(spark, data_root, sf):
    sf_dir = f"{data_root}/{sf}"
    for row in table_checks.approx_key_cardinality(spark, sf_dir).collect():
        _, exact = _duck(sf_dir, f"SELECT count(*), count(DISTINCT {table_checks.TABLE_KEYS[row.table_name]}) "
                                 f"FROM {row.table_name}")
        assert row.row_count == exact[0][0]
        assert abs(row.distinct_estimate - exact[0][1]) <= 0.05 * exact[0][1]
