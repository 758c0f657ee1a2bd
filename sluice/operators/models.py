"""Models: named queries published as views or stored as tables, and their tests.

A model is a function that returns a DataFrame. ``publish_view`` registers it
under a name that later queries use; ``materialize_table`` stores its result,
replacing the previous one. ``model_tests`` runs the ``unique`` and ``not_null``
tests a model declares on its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.checks import check_not_null, check_unique

MODEL_TEST_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("test", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Publish a SQL query as a temporary view and return the view.

    The view keeps the query text, not a snapshot: each read re-plans it, so it
    sees later changes of the tables it reads.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {query}")
    return spark.table(f"`{name}`")


def materialize_table(store, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as table ``name`` of ``store``, replacing any earlier version."""
    store.overwrite(name, df)
    return store.read(name)


def select_source(df: DataFrame, alias: str = "s") -> DataFrame:
    """All columns of a source through a named subquery (``WITH s AS (...) SELECT s.*``)."""
    return df.alias(alias).select(f"{alias}.*")


def filter_model(df: DataFrame, column: str, value) -> DataFrame:
    """Rows of an upstream model whose ``column`` equals ``value``; NULL never equals."""
    return df.where(F.col(column) == F.lit(value))


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate relations by position, keeping duplicates (SQL ``UNION ALL``)."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.union(frame)
    return out


def null_row_like(df: DataFrame) -> DataFrame:
    """One row of NULLs typed like ``df``'s columns: a NULL literal takes the other branch's type."""
    return df.sparkSession.range(1).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def model_tests(model_df: DataFrame, model: str, columns: Sequence[str],
                tests: Sequence[str] = ("unique", "not_null")) -> DataFrame:
    """Run the declared tests of a model's columns.

    One row per (column, test): ``failures`` is the number of duplicated non-NULL
    values for ``unique`` and of NULL rows for ``not_null``; ``status`` is
    ``pass`` when it is 0, else ``fail``.
    """
    parts = []
    for column in columns:
        for test in tests:
            if test == "unique":
                failing = check_unique(model_df, column)
            elif test == "not_null":
                failing = check_not_null(model_df, column)
            else:
                raise ValueError(f"unknown model test {test!r}")
            parts.append(failing.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                "failures",
                F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
