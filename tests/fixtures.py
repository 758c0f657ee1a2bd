"""Small dirty tables: NULL keys, repeated keys, repeated rows, missing parents."""

from pyspark.sql import DataFrame, SparkSession

ACTOR = [(0, "Ada", "Stone"), (1, "Bo", None), (2, None, None), (3, "Cy", "Reed"), (3, "Cy", "Reid"),
         (None, "Di", "Fox"), (None, "Ed", "Gray")]
CATEGORY = [(1, "Action"), (2, None), (2, "Drama"), (None, "Horror"), (None, "Music")]
FILM = [(1, "Alpha", 2006, 1), (2, "Alpha", 1900, 2), (3, "Beta", 2024, 9), (4, "Gamma", 2025, None),
        (5, "Delta", None, 1)]
FILM_ACTOR = [(0, 1), (0, 1), (1, 2), (7, 3), (None, 4)]
FILM_CATEGORY = [(1, 1), (2, None), (3, 2)]
LANGUAGE = [(1,), (2,)]
RAW_ACTOR = [(0, "Ada", "Stone"), (1, "Bo", None)]

SCHEMAS = {
    "actor": "actor_id BIGINT, first_name STRING, last_name STRING",
    "raw_actor": "actor_id BIGINT, first_name STRING, last_name STRING",
    "category": "category_id BIGINT, name STRING",
    "film": "film_id BIGINT, title STRING, release_year INT, language_id BIGINT",
    "film_actor": "actor_id BIGINT, film_id BIGINT",
    "film_category": "film_id BIGINT, category_id BIGINT",
    "language": "language_id BIGINT",
}
ROWS = {"actor": ACTOR, "raw_actor": RAW_ACTOR, "category": CATEGORY, "film": FILM,
        "film_actor": FILM_ACTOR, "film_category": FILM_CATEGORY, "language": LANGUAGE}


def frame(spark: SparkSession, name: str, rows=None) -> DataFrame:
    return spark.createDataFrame(ROWS[name] if rows is None else rows, SCHEMAS[name])


def keys(df: DataFrame, column: str) -> list:
    return sorted((r[column] for r in df.collect()), key=lambda v: (v is not None, v))


def tuples(df: DataFrame) -> list:
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v) for v in t))
