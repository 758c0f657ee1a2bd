"""Single checks of the film catalogue, each returning its offending rows or groups.

Every job is a function of ``(spark, base_dir)``; ``base_dir`` holds one Parquet
file per table. The SQL beside a job states the same result in plain SQL over
tables of the same names, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators import checks
from sluice.plans.context import table
from sluice.sources.catalogue import LANDED_TABLES, SOURCE_TABLES, TABLE_KEYS

# --- duplicates -----------------------------------------------------------------------

ACTOR_ID_DUPLICATES_SQL = """
SELECT actor_id, count(*) AS n FROM actor GROUP BY actor_id HAVING count(*) > 1
"""


def actor_id_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uniqueness check on actor.actor_id: NULL ids form one group."""
    return checks.find_duplicates(table(spark, base_dir, "actor"), "actor_id", nulls="group")


LANGUAGE_ID_DUPLICATES_SQL = """
SELECT language_id, count(*) AS n FROM languages GROUP BY language_id HAVING count(*) > 1
"""


def language_id_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uniqueness check on languages.language_id: NULL ids form one group."""
    return checks.find_duplicates(table(spark, base_dir, "languages"), "language_id", nulls="group")


CATEGORY_ID_CONSISTENCY_SQL = """
SELECT category_id, count(*) AS n FROM category
WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
"""


def category_id_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consistency check on category.category_id: duplicated and not NULL."""
    return checks.check_consistency(table(spark, base_dir, "category"), "category_id")


INVENTORY_ID_CONSISTENCY_SQL = """
SELECT inventory_id, count(*) AS n FROM inventory
WHERE inventory_id IS NOT NULL GROUP BY inventory_id HAVING count(*) > 1
"""


def inventory_id_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consistency check on the largest table, inventory.inventory_id."""
    return checks.check_consistency(table(spark, base_dir, "inventory"), "inventory_id")


ACTOR_ID_UNIQUE_SQL = """
SELECT actor_id, count(*) AS n FROM actor
WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1
"""


def actor_id_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unique test on actor.actor_id, which ignores NULLs."""
    return checks.check_unique(table(spark, base_dir, "actor"), "actor_id")


RAW_ACTOR_ID_UNIQUE_SQL = """
SELECT actor_id, count(*) AS n FROM raw_actor
WHERE actor_id IS NOT NULL GROUP BY actor_id HAVING count(*) > 1
"""


def raw_actor_id_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unique test on the landed copy raw_actor.actor_id."""
    return checks.check_unique(table(spark, base_dir, "raw_actor"), "actor_id")


FILM_TITLE_DUPLICATES_SQL = """
SELECT title, count(*) AS n FROM film GROUP BY title HAVING count(*) > 1
"""


def film_title_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles on more than one film row, compared exactly (case, spaces, Unicode)."""
    return checks.find_duplicates(table(spark, base_dir, "film"), "title", nulls="group")


FILM_TITLE_DUPLICATES_IGNORING_CASE_SQL = """
SELECT lower(rtrim(title, ' ')) AS title_key, count(*) AS n, count(DISTINCT title) AS variants
FROM film WHERE title IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def film_title_duplicates_ignoring_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles that repeat once case and trailing spaces are ignored, as a
    case-insensitive source database compares them."""
    return checks.duplicates_ignoring_case(table(spark, base_dir, "film"), "title", key_name="title_key")


FILM_ACTOR_PAIR_DUPLICATES_SQL = """
SELECT actor_id, film_id, count(*) AS n FROM film_actor GROUP BY actor_id, film_id HAVING count(*) > 1
"""


def film_actor_pair_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """(actor_id, film_id) pairs cast more than once; last_update is ignored."""
    return checks.find_duplicates(table(spark, base_dir, "film_actor"), ["actor_id", "film_id"])


RAW_FILM_REPEATED_ROWS_SQL = """
SELECT film_id, title, description, release_year, language_id, last_update, count(*) AS n
FROM raw_film GROUP BY ALL HAVING count(*) > 1
"""


def raw_film_repeated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows landed more than once in raw_film."""
    return checks.repeated_rows(table(spark, base_dir, "raw_film"))


# --- references -----------------------------------------------------------------------

FILMS_WITH_UNKNOWN_LANGUAGE_SQL = """
SELECT * FROM film WHERE language_id NOT IN (SELECT language_id FROM languages)
"""


def films_with_unknown_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """film.language_id NOT IN languages.language_id, with SQL's NULL rule."""
    return checks.check_foreign_key(table(spark, base_dir, "film"), table(spark, base_dir, "languages"),
                                    "language_id", nulls="sql")


def _orphans_sql(child: str, column: str, parent: str, parent_column: str | None = None) -> str:
    parent_column = parent_column or column
    return (f"SELECT * FROM {child} c WHERE c.{column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_column} = c.{column})")


CAST_WITH_UNKNOWN_ACTOR_SQL = _orphans_sql("film_actor", "actor_id", "actor")
CAST_WITH_UNKNOWN_FILM_SQL = _orphans_sql("film_actor", "film_id", "film")
FILM_CATEGORY_WITH_UNKNOWN_CATEGORY_SQL = _orphans_sql("film_category", "category_id", "category")
INVENTORY_WITH_UNKNOWN_FILM_SQL = _orphans_sql("inventory", "film_id", "film")
ACTORS_IN_NO_FILM_SQL = _orphans_sql("actor", "actor_id", "film_actor")


def cast_with_unknown_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    """film_actor rows whose actor_id matches no actor, NULL keys ignored on both sides."""
    return checks.check_foreign_key(table(spark, base_dir, "film_actor"), table(spark, base_dir, "actor"),
                                    "actor_id", nulls="ignore")


def cast_with_unknown_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """film_actor rows whose film_id matches no film, NULL keys ignored on both sides."""
    return checks.check_foreign_key(table(spark, base_dir, "film_actor"), table(spark, base_dir, "film"),
                                    "film_id", nulls="ignore")


def film_category_with_unknown_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """film_category rows whose category_id matches no category, NULL keys ignored."""
    return checks.check_foreign_key(table(spark, base_dir, "film_category"), table(spark, base_dir, "category"),
                                    "category_id", nulls="ignore")


def inventory_with_unknown_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """inventory rows whose film_id matches no film, NULL keys ignored.

    One film holds about a tenth of all copies. Its rows reach the anti join
    like any other; adaptive execution splits the oversized partition, and the
    film side is reduced to distinct keys first.
    """
    return checks.check_foreign_key(table(spark, base_dir, "inventory"), table(spark, base_dir, "film"),
                                    "film_id", nulls="ignore")


def actors_in_no_film(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actors that no film_actor row references, NULL keys ignored on both sides."""
    return checks.check_unreferenced(table(spark, base_dir, "actor"), table(spark, base_dir, "film_actor"),
                                     "actor_id", nulls="ignore")


def _missing_children_sql(parent: str, child: str, column: str) -> str:
    return (f"SELECT p.* FROM {parent} p WHERE NOT EXISTS "
            f"(SELECT 1 FROM {child} c WHERE c.{column} = p.{column})")


FILMS_WITHOUT_CATEGORY_SQL = _missing_children_sql("film", "film_category", "film_id")
FILMS_WITHOUT_INVENTORY_SQL = _missing_children_sql("film", "inventory", "film_id")


def films_without_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with no film_category row; films with a NULL id are always reported."""
    return checks.check_missing_children(table(spark, base_dir, "film"), table(spark, base_dir, "film_category"),
                                         "film_id")


def films_without_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films with no copy in any store."""
    return checks.check_missing_children(table(spark, base_dir, "film"), table(spark, base_dir, "inventory"),
                                         "film_id")


# --- row checks -------------------------------------------------------------------------

FILM_YEAR_CONDITION = "release_year > 1900 and release_year <= 2024"

FILMS_WITH_VALID_YEAR_SQL = f"SELECT film_id FROM film WHERE {FILM_YEAR_CONDITION}"


def films_with_valid_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The characteristics query as configured: film ids whose year satisfies the condition."""
    return checks.rows_matching(table(spark, base_dir, "film"), FILM_YEAR_CONDITION, ["film_id"])


FILMS_WITH_YEAR_OUT_OF_RANGE_SQL = f"""
SELECT film_id, release_year FROM film WHERE ({FILM_YEAR_CONDITION}) IS NOT TRUE
"""


def films_with_year_out_of_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Films whose year lies outside (1900, 2024]; a missing year is outside."""
    return checks.check_range(table(spark, base_dir, "film"), "release_year", 1900, 2024).select(
        "film_id", "release_year")


ACTORS_WITHOUT_NAME_SQL = "SELECT * FROM actor WHERE first_name IS NULL AND last_name IS NULL"


def actors_without_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actor rows with neither a first nor a last name."""
    return checks.check_any_present(table(spark, base_dir, "actor"), ["first_name", "last_name"])


FILM_CATEGORY_WITHOUT_CATEGORY_SQL = "SELECT * FROM film_category WHERE category_id IS NULL"


def film_category_without_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """film_category rows with no category id."""
    return checks.check_not_null(table(spark, base_dir, "film_category"), "category_id")


CAST_WITHOUT_ACTOR_SQL = "SELECT * FROM film_actor WHERE actor_id IS NULL"


def cast_without_actor(spark: SparkSession, base_dir: str) -> DataFrame:
    """film_actor rows with no actor id."""
    return checks.check_not_null(table(spark, base_dir, "film_actor"), "actor_id")


TITLE_LENGTH_LIMIT = 4000

OVERLONG_FILM_TITLES_SQL = f"""
SELECT film_id, CAST(length(title) AS INTEGER) AS title_length FROM film WHERE length(title) > {TITLE_LENGTH_LIMIT}
"""


def overlong_film_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film titles longer than 4,000 characters, counted in code points."""
    return checks.check_max_length(table(spark, base_dir, "film"), "title", TITLE_LENGTH_LIMIT, keep=["film_id"])


LANGUAGES_ROW_COUNT_SQL = "SELECT count(*) AS observed, CAST(8 AS BIGINT) AS expected, count(*) = 8 AS passed FROM languages"


def languages_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The languages table holds the expected 8 rows."""
    return checks.check_row_count(table(spark, base_dir, "languages"), 8)


TABLES_NOT_EMPTY_SQL = """
SELECT 'actor' AS table_name, count(*) > 0 AS passed FROM actor
UNION ALL SELECT 'category', count(*) > 0 FROM category
UNION ALL SELECT 'film', count(*) > 0 FROM film
"""


class EmptyTableError(RuntimeError):
    """Raised when a table that must hold rows is empty."""


def tables_not_empty(spark: SparkSession, base_dir: str, names=("actor", "category", "film")) -> DataFrame:
    """One row per configured source table: whether it has any row.

    Raises ``EmptyTableError`` to the caller when a table is empty. Each test
    reads at most one row per partition.
    """
    parts = [checks.is_not_empty(table(spark, base_dir, n)).select(F.lit(n).alias("table_name"), "passed")
             for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    rows = out.collect()
    empty = [r.table_name for r in rows if not r.passed]
    if empty:
        raise EmptyTableError(f"empty source tables: {', '.join(empty)}")
    return spark.createDataFrame(rows, out.schema)


CATALOGUE_TABLES = SOURCE_TABLES + LANDED_TABLES

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in CATALOGUE_TABLES)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of every source and landed table, NULL keys and repeats included."""
    parts = [checks.row_count(table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "row_count")
             for t in CATALOGUE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_counts_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values in every column of every source table, one pass per table."""
    parts = [checks.null_counts(table(spark, base_dir, t), t) for t in SOURCE_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_key_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and estimated distinct keys of every table, a cheap duplicate screen."""
    return checks.approx_distinct_keys_of(
        {t: (table(spark, base_dir, t), TABLE_KEYS[t]) for t in CATALOGUE_TABLES})


def _null_counts_sql() -> str:
    from sluice.sources.catalogue import TABLE_SCHEMAS
    parts = []
    for t in SOURCE_TABLES:
        for column in (c.split()[0] for c in TABLE_SCHEMAS[t].split(",")):
            parts.append(f"SELECT '{t}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
                         f"count(*) FILTER (WHERE {column} IS NULL) AS null_count FROM {t}")
    return "\nUNION ALL ".join(parts)


NULL_COUNTS_BY_COLUMN_SQL = _null_counts_sql()


CATEGORY_NAME_DUPLICATES_IGNORING_CASE_SQL = """
SELECT lower(rtrim(name, ' ')) AS name_key, count(*) AS n, count(DISTINCT name) AS variants
FROM category WHERE name IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def category_name_duplicates_ignoring_case(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category names that a case-insensitive source database would see as equal."""
    return checks.duplicates_ignoring_case(table(spark, base_dir, "category"), "name", key_name="name_key")


def _untrimmed_text_sql() -> str:
    from sluice.sources.catalogue import TABLE_SCHEMAS
    parts = []
    for t in SOURCE_TABLES:
        for column, type_name in (c.split() for c in TABLE_SCHEMAS[t].split(",")):
            if type_name == "STRING":
                parts.append(f"SELECT '{t}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
                             f"count(*) FILTER (WHERE {column} <> trim({column})) AS untrimmed_rows FROM {t}")
    return "\nUNION ALL ".join(parts)


UNTRIMMED_TEXT_SQL = _untrimmed_text_sql()


def untrimmed_text_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text values with leading or trailing spaces, per string column of every source table."""
    parts = []
    for t in SOURCE_TABLES:
        df = table(spark, base_dir, t)
        if any(f.dataType.typeName() == "string" for f in df.schema.fields):
            parts.append(checks.untrimmed_counts(df, t))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
