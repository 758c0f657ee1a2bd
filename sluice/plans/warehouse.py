"""Warehouse tables of the film catalogue: the current films, their history, and the volume of deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.history import take_in_versions
from sluice.operators.latest import latest_rows
from sluice.operators.models import materialize_table
from sluice.operators.volume import daily_counts, volume_anomalies
from sluice.plans.context import new_landing_store, table
from sluice.sources.catalogue import read_tables

FILM_CATALOGUE_SQL = """
WITH latest AS (
  SELECT film_id, max(title) AS title, max(release_year) AS release_year, max(language_id) AS language_id
  FROM film f
  WHERE last_update = (SELECT max(last_update) FROM film g WHERE g.film_id = f.film_id)
  GROUP BY film_id)
SELECT film_id, title, release_year, language_id,
       (SELECT max(rtrim(name, ' ')) FROM languages l WHERE l.language_id = f.language_id) AS language,
       coalesce((SELECT list_sort(list(DISTINCT rtrim(c.name, ' '))) FROM film_category fc JOIN category c USING (category_id)
                 WHERE fc.film_id = f.film_id AND c.name IS NOT NULL), []) AS categories,
       (SELECT count(DISTINCT actor_id) FROM film_actor a WHERE a.film_id = f.film_id) AS actors,
       (SELECT count(DISTINCT inventory_id) FROM inventory i WHERE i.film_id = f.film_id) AS copies
FROM latest f
"""


def film_catalogue(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per film, with its language, categories, cast size and copies; stored as a table that each run replaces.

    Every other table is reduced to one row per film before the join, so all of them meet on film_id without
    a further shuffle, and a film with very many copies is one row by then.
    """
    t = read_tables(spark, base_dir, ("film", "languages", "film_category", "category", "film_actor", "inventory"))
    films = latest_rows(t["film"].select("film_id", "title", "release_year", "language_id", "last_update"), "film_id", "last_update")
    languages = t["languages"].groupBy("language_id").agg(F.max(F.rtrim("name")).alias("language"))
    names = t["category"].where("name IS NOT NULL").select("category_id", F.rtrim("name").alias("name")).distinct()
    categories = (t["film_category"].select("film_id", "category_id").distinct().join(names, "category_id")
                  .groupBy("film_id").agg(F.array_sort(F.collect_set("name")).alias("categories")))
    actors = t["film_actor"].groupBy("film_id").agg(F.count_distinct("actor_id").alias("actors"))
    copies = t["inventory"].groupBy("film_id").agg(F.count_distinct("inventory_id").alias("copies"))
    catalogue = (films.join(categories, "film_id", "left").join(actors, "film_id", "left").join(copies, "film_id", "left")
                 .join(languages, "language_id", "left")
                 .select("film_id", "title", "release_year", "language_id", "language",
                         F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                         F.coalesce("actors", F.lit(0)).alias("actors"), F.coalesce("copies", F.lit(0)).alias("copies")))
    return materialize_table(new_landing_store(spark, "warehouse"), "film_catalogue", catalogue)


FILM_HISTORY_SQL = """
WITH versions AS (SELECT * FROM raw_film WHERE film_id IS NOT NULL UNION SELECT * FROM film WHERE film_id IS NOT NULL)
SELECT *, (SELECT min(n.last_update) FROM versions n WHERE n.film_id = v.film_id AND n.last_update > v.last_update) AS valid_to,
       EXISTS (SELECT 1 FROM film f WHERE f.film_id = v.film_id AND f.title IS NOT DISTINCT FROM v.title
               AND f.description IS NOT DISTINCT FROM v.description AND f.release_year IS NOT DISTINCT FROM v.release_year
               AND f.language_id IS NOT DISTINCT FROM v.language_id AND f.last_update = v.last_update) AS in_source
FROM versions v
"""


def film_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every film and when the next one replaced it: first the landed versions, then those of the source.

    Takes the source in twice, to confirm that a repeat changes nothing.
    """
    store, film = new_landing_store(spark, "history"), table(spark, base_dir, "film")
    take_in_versions(table(spark, base_dir, "raw_film"), store, "film_history", "film_id", "last_update", current=False)
    take_in_versions(film, store, "film_history", "film_id", "last_update")
    if take_in_versions(film, store, "film_history", "film_id", "last_update"):
        raise RuntimeError("taking in the same films again changed their history")
    return store.read("film_history")


GROWING_TABLES = ("actor", "film", "film_actor", "film_category", "inventory")


def _volume_sql() -> str:
    days = "\n  UNION ALL ".join(f"SELECT '{t}' AS table_name, CAST(last_update AS DATE) AS day FROM {t}" for t in GROWING_TABLES)
    return f"""
WITH stamped AS ({days}),
calendar AS (SELECT table_name, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
             FROM stamped GROUP BY table_name),
counts AS (SELECT c.table_name, c.day, count(s.day) AS n FROM calendar c
           LEFT JOIN stamped s ON s.table_name = c.table_name AND s.day = c.day GROUP BY ALL),
judged AS (SELECT *, count(*) OVER w AS days, sum(n) OVER w AS s, sum(n * n) OVER w AS q FROM counts
           WINDOW w AS (PARTITION BY table_name ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT table_name, day, n AS row_count, s / 14 AS expected FROM judged
WHERE days = 14 AND (14 * n - s) * (14 * n - s) > 9 * (14 * q - s * s)
"""


DAILY_VOLUME_ANOMALIES_SQL = _volume_sql()


def daily_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a growing table received unusually many or few rows: a broken or a repeated delivery."""
    return volume_anomalies(daily_counts(read_tables(spark, base_dir, GROWING_TABLES), "last_update"))
