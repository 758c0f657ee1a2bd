"""Repairs of the film catalogue's landing tables, and clean copies of its sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.cleaning import CleaningRule, clean_tables
from sluice.operators.drift import repair_drift
from sluice.operators.upsert import UPSERT_AUDIT_SCHEMA, upsert
from sluice.plans.context import landing_store_with, new_landing_store
from sluice.sources.catalogue import read_tables

CHANGED_AT = "last_update"

#: Key, and landing table, of each source table.
LANDING_TABLES = {
    "actor": (("actor_id",), "raw_actor"),
    "category": (("category_id",), "raw_category"),
    "film": (("film_id",), "raw_film"),
    "film_actor": (("actor_id", "film_id"), "raw_film_actor"),
    "film_category": (("film_id", "category_id"), "raw_film_category"),
    "inventory": (("inventory_id",), "raw_inventory"),
    "languages": (("language_id",), "raw_language"),
}

#: What makes a row of each source table clean; tables follow those that they refer to.
CLEANING_RULES = {
    "languages": CleaningRule(("language_id",)),
    "category": CleaningRule(("category_id",), "name IS NOT NULL"),
    "actor": CleaningRule(("actor_id",), "first_name IS NOT NULL OR last_name IS NOT NULL"),
    "film": CleaningRule(("film_id",), "release_year > 1900 AND release_year <= 2024", {"language_id": "languages"}),
    "film_actor": CleaningRule(("actor_id", "film_id"), None, {"actor_id": "actor", "film_id": "film"}),
    "film_category": CleaningRule(("film_id", "category_id"), None, {"film_id": "film", "category_id": "category"}),
    "inventory": CleaningRule(("inventory_id",), None, {"film_id": "film"}),
}


def _drift_sql() -> str:
    parts = []
    for name, key in (("actor", "actor_id"), ("film", "film_id")):
        known = f"SELECT * FROM {name} WHERE {key} IS NULL OR {key} <= (SELECT max({key}) FROM raw_{name})"
        sides = {"s": (known, f"SELECT * FROM raw_{name}"), "t": (f"SELECT * FROM raw_{name}", known)}
        counts = {side: f"(SELECT CAST(floor({key} / 1000) AS BIGINT) * 1000 AS r, count(*) AS n FROM ({a}) GROUP BY r)" for side, (a, _) in sides.items()}
        more = {side: f"(SELECT CAST(floor({key} / 1000) AS BIGINT) * 1000 AS r, count(*) AS n FROM ({a} EXCEPT ALL {b}) GROUP BY r)" for side, (a, b) in sides.items()}
        ranges = " UNION ".join(f"SELECT r FROM {m}" for m in more.values())
        columns = ", ".join(f"coalesce((SELECT n FROM {q} q WHERE q.r IS NOT DISTINCT FROM d.r), 0) AS {label}" for q, label in (
            (counts["s"], "source_rows"), (counts["t"], "landed_rows"), (more["s"], "missing_rows"), (more["t"], "surplus_rows")))
        parts.append(f"SELECT '{name}' AS table_name, r AS range_start, {columns} FROM ({ranges}) d "
                     f"WHERE (SELECT max({key}) FROM raw_{name}) IS NOT NULL")
    return "\nUNION ALL ".join(parts)


DRIFTED_RANGES_SQL = _drift_sql()


def repair_landed_actors_and_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the ranges of a thousand keys in which landed actors and films differ from the source, and repair those."""
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    sources = read_tables(spark, base_dir, ("actor", "film"))
    found = [repair_drift(df, store, f"raw_{name}", f"{name}_id").select(F.lit(name).alias("table_name"), "*")
             for name, df in sources.items()]
    return reduce(DataFrame.unionByName, found)


def _latest_sql(table: str, keys: tuple[str, ...], columns: tuple[str, ...]) -> str:
    """One row a key of ``table``: greatest time of change, then each column's greatest value."""
    by = ", ".join(keys)
    values = ", ".join(c if c in keys or c == CHANGED_AT else f"max({c}) AS {c}" for c in columns)
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT {values} FROM (SELECT *, max({CHANGED_AT}) OVER (PARTITION BY {by}) AS newest FROM {table} WHERE {present}) "
            f"WHERE {CHANGED_AT} = newest GROUP BY {by}, {CHANGED_AT}")


def _columns(table: str) -> tuple[str, ...]:
    from sluice.sources.catalogue import table_schema
    return tuple(table_schema(table).fieldNames())


def _upsert_sql() -> str:
    parts = []
    for name, (keys, target) in LANDING_TABLES.items():
        columns, present = _columns(name), " AND ".join(f"{k} IS NOT NULL" for k in keys)
        landed = f"(SELECT * FROM {target})" if target in ("raw_actor", "raw_film") else f"(SELECT * FROM {name} WHERE false)"
        latest = _latest_sql(f"(SELECT * FROM {name} UNION ALL SELECT * FROM {landed})", keys, columns)
        known = " AND ".join(f"l.{k} = n.{k}" for k in keys)
        equal = " AND ".join(f"l.{c} IS NOT DISTINCT FROM n.{c}" for c in columns)
        parts.append(f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {landed}) AS rows_before,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM {landed} l WHERE {known})) AS keys_inserted,
       count(*) FILTER (EXISTS (SELECT 1 FROM {landed} l WHERE {known}) AND NOT EXISTS (SELECT 1 FROM {landed} l WHERE {equal})) AS keys_updated,
       count(*) + (SELECT count(*) FROM {landed} WHERE NOT ({present})) AS rows_after
FROM ({latest}) n""")
    return "\nUNION ALL ".join(parts)


UPSERT_AUDIT_SQL = _upsert_sql()


def upsert_landing_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring all seven landing tables up to date by key: changed and late rows land too; one audit row each."""
    store = landing_store_with(spark, base_dir, ["raw_actor", "raw_film"])
    sources = read_tables(spark, base_dir, LANDING_TABLES)
    return spark.createDataFrame([(name, *upsert(sources[name], store, target, keys, CHANGED_AT))
                                  for name, (keys, target) in LANDING_TABLES.items()], UPSERT_AUDIT_SCHEMA)


def _cleaning_sql() -> str:
    steps, parts = [], []
    for name, rule in CLEANING_RULES.items():
        orphaned = " OR ".join(f"({column} IS NOT NULL AND {column} NOT IN (SELECT {LANDING_TABLES[other][0][0]} FROM clean_{other}))"
                               for column, other in rule.references.items()) or "false"
        steps.append(f"judged_{name} AS (SELECT *, coalesce({rule.condition or 'true'}, false) AS valid, {orphaned} AS orphan "
                     f"FROM ({_latest_sql(name, rule.key, _columns(name))}))")
        steps.append(f"clean_{name} AS (SELECT * FROM judged_{name} WHERE valid AND NOT orphan)")
        present = " AND ".join(f"{k} IS NOT NULL" for k in rule.key)
        parts.append(f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_in, (SELECT count(*) FROM {name} WHERE NOT ({present})) AS null_key,
       (SELECT count(*) FROM {name} WHERE {present}) - count(*) AS repeated, count(*) FILTER (NOT valid) AS invalid,
       count(*) FILTER (valid AND orphan) AS orphaned, count(*) FILTER (valid AND NOT orphan) AS rows_out FROM judged_{name}""")
    return "WITH " + ",\n".join(steps) + "\nUNION ALL ".join(parts)


CLEANING_REPORT_SQL = _cleaning_sql()


def publish_clean_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish clean copies of all seven source tables, and report how many rows were removed for which reason."""
    return clean_tables(read_tables(spark, base_dir, CLEANING_RULES), CLEANING_RULES, new_landing_store(spark, "clean"), CHANGED_AT)
