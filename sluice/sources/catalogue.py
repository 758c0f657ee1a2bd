"""The film catalogue's tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

# The seven source tables of the catalogue and the landing copies an hourly
# loader keeps of two of them.
SOURCE_TABLES = ("category", "languages", "actor", "film", "film_actor", "film_category", "inventory")
LANDED_TABLES = ("raw_actor", "raw_film")

# Key column of each table: the first column.
TABLE_KEYS = {
    "category": "category_id",
    "languages": "language_id",
    "actor": "actor_id",
    "film": "film_id",
    "film_actor": "actor_id",
    "film_category": "film_id",
    "inventory": "inventory_id",
    "raw_actor": "actor_id",
    "raw_film": "film_id",
}


# Declared schemas of the catalogue tables, for streams and typed reads.
TABLE_SCHEMAS = {
    "category": "category_id BIGINT, name STRING, last_update TIMESTAMP_NTZ",
    "languages": "language_id BIGINT, name STRING, last_update TIMESTAMP_NTZ",
    "actor": "actor_id BIGINT, first_name STRING, last_name STRING, last_update TIMESTAMP_NTZ",
    "film": ("film_id BIGINT, title STRING, description STRING, release_year INT, language_id BIGINT, "
             "last_update TIMESTAMP_NTZ"),
    "film_actor": "actor_id BIGINT, film_id BIGINT, last_update TIMESTAMP_NTZ",
    "film_category": "film_id BIGINT, category_id BIGINT, last_update TIMESTAMP_NTZ",
    "inventory": "inventory_id BIGINT, film_id BIGINT, store_id INT, last_update TIMESTAMP_NTZ",
}
TABLE_SCHEMAS["raw_actor"] = TABLE_SCHEMAS["actor"]
TABLE_SCHEMAS["raw_film"] = TABLE_SCHEMAS["film"]


def table_schema(name: str) -> StructType:
    """The declared schema of a catalogue table."""
    return _parse_ddl(TABLE_SCHEMAS[name])


def _parse_ddl(ddl: str) -> StructType:
    fields = []
    for column in ddl.split(","):
        name, type_name = column.split()
        fields.append(StructField(name, _TYPES[type_name](), True))
    return StructType(fields)


_TYPES = {"BIGINT": LongType, "INT": IntegerType, "STRING": StringType, "TIMESTAMP_NTZ": TimestampNTZType}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one catalogue table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def register_views(spark: SparkSession, base_dir: str, names, prefix: str = "") -> None:
    """Name catalogue tables for SQL as temporary views over their files.

    The views hold the query text, so each query lists the files again and sees
    tables that changed since the view was made.
    """
    for name in names:
        path = table_path(base_dir, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{prefix}{name}` AS SELECT * FROM parquet.`{path}`")
