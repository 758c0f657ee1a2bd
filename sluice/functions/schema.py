"""Schema comparison between a source and the landing table it feeds.

Columns are matched by exact name; nullability and column order are ignored,
because appends match columns by name and every landing column is nullable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType, StructField, StructType

SCHEMA_DIFF_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("source_type", StringType()),
    StructField("target_type", StringType()),
    StructField("status", StringType()),
])


class SchemaMismatchError(ValueError):
    """Raised before a write when the incoming columns differ from the table's."""

    def __init__(self, table: str, differences: list[tuple]):
        self.table = table
        self.differences = differences
        detail = ", ".join(f"{c}: {s} -> {t} ({st})" for c, s, t, st in differences)
        super().__init__(f"schema of {table} differs from the incoming rows: {detail}")


def sql_type_name(data_type: DataType) -> str:
    """Spark SQL name of a type, upper case: BIGINT, STRING, TIMESTAMP_NTZ, DECIMAL(10,2)."""
    return data_type.simpleString().upper()


def compare_schemas(source: StructType, target: StructType) -> list[tuple]:
    """Every column of either schema as (column, source_type, target_type, status).

    Status is ``same``, ``type_differs``, ``missing_in_target`` or
    ``missing_in_source``. Source columns come first, in source order.
    """
    target_types = {f.name: f.dataType for f in target.fields}
    source_names = {f.name for f in source.fields}
    rows = []
    for field in source.fields:
        other = target_types.get(field.name)
        if other is None:
            rows.append((field.name, sql_type_name(field.dataType), None, "missing_in_target"))
        elif other == field.dataType:
            rows.append((field.name, sql_type_name(field.dataType), sql_type_name(other), "same"))
        else:
            rows.append((field.name, sql_type_name(field.dataType), sql_type_name(other), "type_differs"))
    for field in target.fields:
        if field.name not in source_names:
            rows.append((field.name, None, sql_type_name(field.dataType), "missing_in_source"))
    return rows


def schema_differences(source: StructType, target: StructType) -> list[tuple]:
    """Only the columns whose status is not ``same``."""
    return [row for row in compare_schemas(source, target) if row[3] != "same"]


def schema_diff(spark: SparkSession, pairs: dict[str, tuple[StructType, StructType]]) -> DataFrame:
    """Compare several (source, target) schema pairs, keyed by source table name.

    Schemas are metadata held by the driver, so the few rows are built there.
    """
    rows = [(table, *row) for table, (source, target) in pairs.items()
            for row in compare_schemas(source, target)]
    return spark.createDataFrame(rows, SCHEMA_DIFF_SCHEMA)
