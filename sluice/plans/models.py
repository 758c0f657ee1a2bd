"""Models over the film catalogue, their tests, and reconciliation of landed copies."""

from __future__ import annotations

import collections
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import models, reconcile
from sluice.plans.context import new_landing_store, table
from sluice.sources.catalogue import register_views, table_path

log = logging.getLogger(__name__)

# --- simple models ---------------------------------------------------------------------------

ACTOR_THROUGH_SUBQUERY_SQL = "WITH s AS (SELECT * FROM actor) SELECT s.* FROM s"


def actor_through_subquery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every column of the actor source through a named subquery, as the source model does."""
    return models.select_source(table(spark, base_dir, "actor"))


FILMS_IN_LANGUAGE_ONE_SQL = "SELECT * FROM film WHERE language_id = 1"


def films_in_language_one(spark: SparkSession, base_dir: str) -> DataFrame:
    """An upstream model filtered by equality: films whose language_id is 1."""
    return models.filter_model(table(spark, base_dir, "film"), "language_id", 1)


LANGUAGE_IDS_AND_NULL_SQL = "SELECT language_id AS id FROM languages UNION ALL SELECT CAST(NULL AS BIGINT)"


def language_ids_and_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language ids plus one NULL row, duplicates kept; the NULL takes the ids' type."""
    ids = table(spark, base_dir, "languages").select(F.col("language_id").alias("id"))
    return models.union_all(ids, models.null_row_like(ids))


CATEGORY_NAMES_SQL = "SELECT category_id, name FROM category"


def store_category_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store category ids and names as a table, twice; each store replaces the last."""
    store = new_landing_store(spark, "models")
    model = table(spark, base_dir, "category").select("category_id", "name")
    models.materialize_table(store, "category_names", model)
    return models.materialize_table(store, "category_names", model)


FILM_VIEW_SQL = "SELECT * FROM film"


def film_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish a view over the film source and read it back through the view."""
    path = table_path(base_dir, "film").replace("`", "``")
    models.publish_view(spark, "film_source_view", f"SELECT * FROM parquet.`{path}`")
    return spark.sql("SELECT * FROM film_source_view")


# --- published models and their tests ----------------------------------------------------------

# Catalogue tables are named for the models' SQL with this prefix, so that the
# views never shadow a table or view of the same plain name in the session.
SOURCE_VIEW_PREFIX = "catalogue_"

SOURCE_MODEL_VIEW = "WITH s AS (SELECT * FROM catalogue_actor) SELECT s.* FROM s"


def build_source_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``source_data_quality``, a pass-through view of actor, and test actor_id.

    Returns the results of its ``unique`` and ``not_null`` tests.
    """
    register_views(spark, base_dir, ["actor"], prefix=SOURCE_VIEW_PREFIX)
    view = models.publish_view(spark, "source_data_quality", SOURCE_MODEL_VIEW)
    return models.model_tests(view, "source_data_quality", ["actor_id"])


SOURCE_MODEL_TESTS_SQL = """
SELECT 'source_data_quality' AS model, 'actor_id' AS column_name, 'unique' AS test,
       (SELECT count(*) FROM (SELECT actor_id FROM actor WHERE actor_id IS NOT NULL
        GROUP BY actor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'source_data_quality', 'actor_id', 'not_null', (SELECT count(*) FROM actor WHERE actor_id IS NULL)
"""

TARGET_MODEL_QUERY = """
SELECT t.* FROM actor s JOIN raw_actor t ON s.actor_id = t.actor_id
"""


# The same join as TARGET_MODEL_QUERY, written so that a hot actor_id never lands
# in one task: the source side is reduced to one count per id, and each landed row
# is repeated that many times after the join.
TARGET_MODEL_VIEW = """
SELECT t.* FROM catalogue_raw_actor t
JOIN (SELECT actor_id AS source_id, count(*) AS source_rows FROM catalogue_actor
      WHERE actor_id IS NOT NULL GROUP BY actor_id) s
  ON t.actor_id = s.source_id
LATERAL VIEW explode(sequence(1, CAST(s.source_rows AS INT))) copies AS copy
"""


def build_target_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish ``target_data_quality``, source actors joined to landed actors, and test it.

    The view is the reconciliation join (one landed row per matching pair). Returns the results of its ``unique`` and
    ``not_null`` tests on actor_id, taken from counts per id: no pair is written out for them.
    """
    register_views(spark, base_dir, ["actor", "raw_actor"], prefix=SOURCE_VIEW_PREFIX)
    models.publish_view(spark, "target_data_quality", TARGET_MODEL_VIEW)
    return reconcile.reconcile_join_tests(table(spark, base_dir, "actor"), table(spark, base_dir, "raw_actor"), "actor_id",
                                          "target_data_quality")


TARGET_MODEL_TESTS_SQL = f"""
WITH m AS ({TARGET_MODEL_QUERY})
SELECT 'target_data_quality' AS model, 'actor_id' AS column_name, 'unique' AS test,
       (SELECT count(*) FROM (SELECT actor_id FROM m WHERE actor_id IS NOT NULL
        GROUP BY actor_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'target_data_quality', 'actor_id', 'not_null', (SELECT count(*) FROM m WHERE actor_id IS NULL)
"""


def _with_status(sql: str) -> str:
    return (f"SELECT model, column_name, test, failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({sql})")


SOURCE_MODEL_TESTS_SQL = _with_status(SOURCE_MODEL_TESTS_SQL)
TARGET_MODEL_TESTS_SQL = _with_status(TARGET_MODEL_TESTS_SQL)

# --- reconciliation ------------------------------------------------------------------------------

ACTOR_RECONCILE_JOIN_SQL = TARGET_MODEL_QUERY


def actor_reconcile_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed actors joined to source actors on actor_id; duplicates multiply."""
    return reconcile.reconcile_join(table(spark, base_dir, "actor"), table(spark, base_dir, "raw_actor"),
                                    "actor_id")


RECONCILE_COUNTS_SQL = """
SELECT 'actor' AS table_name, (SELECT count(*) FROM actor) AS source_rows, (SELECT count(*) FROM raw_actor) AS target_rows
UNION ALL SELECT 'film', (SELECT count(*) FROM film), (SELECT count(*) FROM raw_film)
"""


def reconcile_counts_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source and landed row counts side by side, to show count drift.

    Two warning-level tests flag a count shared by more than one report row;
    they are logged and never change the report.
    """
    report = reconcile.reconcile_counts(spark, {
        "actor": (table(spark, base_dir, "actor"), table(spark, base_dir, "raw_actor")),
        "film": (table(spark, base_dir, "film"), table(spark, base_dir, "raw_film")),
    })
    # One row per table: the report is small and bounded, so its tests run here.
    rows = report.collect()
    for column in ("source_rows", "target_rows"):
        seen = collections.Counter(r[column] for r in rows if r[column] is not None)
        shared = sorted(v for v, n in seen.items() if n > 1)
        if shared:
            log.warning("reconcile counts: %s values shared by several tables: %s", column, shared)
    return spark.createDataFrame(rows, report.schema)


def film_row_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film ids whose landed rows differ from the source: missing, deleted, changed, repeated."""
    return reconcile.reconcile_rows(table(spark, base_dir, "film"), table(spark, base_dir, "raw_film"), "film_id")


FILM_ROW_DRIFT_SQL = """
WITH s AS (SELECT film_id, count(*) AS source_rows FROM film WHERE film_id IS NOT NULL GROUP BY 1),
t AS (SELECT film_id, count(*) AS target_rows FROM raw_film WHERE film_id IS NOT NULL GROUP BY 1),
c AS (SELECT coalesce(s.film_id, t.film_id) AS film_id, coalesce(source_rows, 0) AS source_rows,
             coalesce(target_rows, 0) AS target_rows FROM s FULL OUTER JOIN t ON s.film_id = t.film_id),
d AS (SELECT DISTINCT film_id FROM (
        (SELECT * FROM film WHERE film_id IS NOT NULL EXCEPT SELECT * FROM raw_film WHERE film_id IS NOT NULL)
        UNION ALL
        (SELECT * FROM raw_film WHERE film_id IS NOT NULL EXCEPT SELECT * FROM film WHERE film_id IS NOT NULL)))
SELECT c.film_id,
       CASE WHEN target_rows = 0 THEN 'missing_in_target'
            WHEN source_rows = 0 THEN 'missing_in_source'
            WHEN d.film_id IS NOT NULL THEN 'changed'
            ELSE 'repeated' END AS status,
       source_rows, target_rows
FROM c LEFT JOIN d ON c.film_id = d.film_id
WHERE target_rows = 0 OR source_rows = 0 OR d.film_id IS NOT NULL OR source_rows <> target_rows
"""


def missed_late_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film rows the watermark will never load: ids at or below it that never landed."""
    return reconcile.missed_late_keys(table(spark, base_dir, "film"), table(spark, base_dir, "raw_film"), "film_id")


MISSED_LATE_FILMS_SQL = """
SELECT * FROM film f
WHERE f.film_id IS NOT NULL AND f.film_id <= (SELECT max(film_id) FROM raw_film)
  AND NOT EXISTS (SELECT 1 FROM raw_film r WHERE r.film_id = f.film_id)
"""


# --- load health ----------------------------------------------------------------------------------

# Landed tables and the source each one copies, with its key.
LANDED_PAIRS = (("raw_actor", "actor", "actor_id"), ("raw_film", "film", "film_id"))


def load_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the watermark strategy leaves behind, per landed table.

    ``watermark``: the landed maximum key; ``pending_rows``: source rows that the next
    load copies (those above it, or all while no key has landed); ``missed_rows``: source rows at or below it
    whose key never landed (late keys, never copied); ``null_key_rows``: source
    rows with no key, copied only by a first load.
    """
    parts = []
    for target, source_name, key in LANDED_PAIRS:
        source, landed = table(spark, base_dir, source_name), table(spark, base_dir, target)
        mark = landed.select(F.max(key)).scalar()
        missed = reconcile.missed_late_keys(source, landed, key).select(F.count(F.lit(1))).scalar()
        counts = source.agg(
            F.count_if(mark.isNull() | (F.col(key) > mark)).alias("pending_rows"),
            F.count_if(F.col(key).isNull()).alias("null_key_rows"))
        parts.append(counts.select(
            F.lit(target).alias("table_name"), mark.alias("watermark"),
            F.coalesce("pending_rows", F.lit(0)).cast("bigint").alias("pending_rows"),
            missed.cast("bigint").alias("missed_rows"), F.col("null_key_rows").cast("bigint")))
    return parts[0].unionByName(parts[1])


LOAD_LAG_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT max({k}) FROM {t}) AS watermark, "
    f"(SELECT count(*) FROM {s} WHERE (SELECT max({k}) FROM {t}) IS NULL OR {k} > (SELECT max({k}) FROM {t})) AS pending_rows, "
    f"(SELECT count(*) FROM {s} x WHERE x.{k} <= (SELECT max({k}) FROM {t}) "
    f"AND NOT EXISTS (SELECT 1 FROM {t} y WHERE y.{k} = x.{k})) AS missed_rows, "
    f"(SELECT count(*) FROM {s} WHERE {k} IS NULL) AS null_key_rows"
    for t, s, k in LANDED_PAIRS)


def freshness_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each landed table trails its source in time.

    ``source_latest`` and ``target_latest`` are the latest ``last_update`` of each
    side; ``lag_seconds`` is the whole seconds between them (0 when the copy is
    current).
    """
    parts = []
    for target, source_name, _ in LANDED_PAIRS:
        source_latest = table(spark, base_dir, source_name).select(F.max("last_update")).scalar()
        target_latest = table(spark, base_dir, target).select(F.max("last_update")).scalar()
        parts.append(spark.range(1).select(
            F.lit(target).alias("table_name"), source_latest.alias("source_latest"),
            target_latest.alias("target_latest"),
            F.timestamp_diff("SECOND", target_latest, source_latest).cast("bigint").alias("lag_seconds")))
    return parts[0].unionByName(parts[1])


FRESHNESS_LAG_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT max(last_update) FROM {s}) AS source_latest, "
    f"(SELECT max(last_update) FROM {t}) AS target_latest, "
    f"CAST(trunc((epoch_us((SELECT max(last_update) FROM {s})) - epoch_us((SELECT max(last_update) FROM {t})))"
    f" / 1000000.0) AS BIGINT) AS lag_seconds"
    for t, s, _ in LANDED_PAIRS)


STALE_FILMS_SQL = """
SELECT s.film_id, t.landed_update, s.source_update FROM
  (SELECT film_id, max(last_update) AS source_update FROM film WHERE film_id IS NOT NULL GROUP BY 1) s
  JOIN (SELECT film_id, max(last_update) AS landed_update FROM raw_film WHERE film_id IS NOT NULL GROUP BY 1) t
  ON s.film_id = t.film_id
WHERE s.source_update > t.landed_update
"""


def stale_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed films whose source row changed after it landed: updates a watermark load never copies.

    One row per film id present on both sides whose latest source ``last_update``
    is later than its latest landed one, with both timestamps. Both sides are
    reduced to one row per id before the join.
    """
    return reconcile.stale_keys(table(spark, base_dir, "film"), table(spark, base_dir, "raw_film"),
                                "film_id", "last_update")
