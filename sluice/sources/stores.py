"""Where tables live: a folder of Parquet tables, a catalog namespace, or a database.

All three stores share one small interface so that loads and checks do not care
where a table lives:

``exists(name)``, ``read(name)``, ``schema(name)``, ``append(name, df)`` and
``overwrite(name, df)``.

``append`` creates the table (and its namespace) when it is absent, even for an
empty DataFrame, so a first load of an empty source still leaves a table with the
source schema. It matches columns by name and raises ``SchemaMismatchError``
before writing anything when the incoming schema differs from the table's.
"""

from __future__ import annotations

import datetime as dt
import decimal
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.schema import SchemaMismatchError, schema_differences


def quote_ident(name: str) -> str:
    """Quote one identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def _check_append_schema(incoming: DataFrame, existing_schema, table: str) -> DataFrame:
    """Raise when the schemas differ; else return ``incoming`` in the table's column order."""
    diffs = schema_differences(incoming.schema, existing_schema)
    if diffs:
        raise SchemaMismatchError(table, diffs)
    return incoming.select(*[quote_ident(f.name) for f in existing_schema.fields])


def _max_value(df: DataFrame, column: str):
    c = F.col(quote_ident(column))
    row = df.agg(F.max(c).alias("v"), F.max(c).cast("string").alias("t")).first()
    return row["v"], row["t"]


def sql_literal(value) -> str:
    """A value as a SQL literal, for queries sent to a database."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float, decimal.Decimal)):
        return str(value)
    if isinstance(value, dt.datetime):
        return f"'{value.isoformat()}'"  # T-SQL has no typed literals; PostgreSQL takes both
    if isinstance(value, dt.date):
        return f"'{value.isoformat()}'"
    return "'" + str(value).replace("'", "''") + "'"


def range_predicates(column: str, ranges, without_key: bool = False) -> list[str]:
    """The condition of each query that reads one range, (above, up to), of a database table's ``column``."""
    quoted = f'"{column}"'
    inside = [f"{quoted} > {sql_literal(above)} AND {quoted} <= {sql_literal(upto)}" for above, upto in ranges]
    return inside + [f"{quoted} IS NULL"] * without_key or ["1 = 0"]


class ParquetStore:
    """Tables as Parquet folders under one root folder: ``<root>/<name>``.

    Appends add files; a failed job commits none of its files. Tables are never
    replaced or deleted; ``CatalogStore`` replaces tables atomically.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException:
            return False

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def schema(self, name: str):
        return self.read(name).schema

    def max_value(self, name: str, column: str):
        """The largest non-NULL value of ``column`` and its text (None, None when there is none)."""
        return _max_value(self.read(name), column)

    def bounds(self, name: str, column: str):
        """Smallest and largest value of ``column``."""
        return tuple(self.read(name).agg(F.min(quote_ident(column)), F.max(quote_ident(column))).first())

    def read_ranges(self, name: str, column: str, ranges, without_key: bool = False) -> DataFrame:
        """The rows in ``ranges``, (above, up to) pairs of ``column`` that follow one another; with ``without_key``
        also those where it is NULL. Files are split by size already, so this is one filtered scan."""
        c = F.col(quote_ident(column))
        inside = (c > ranges[0][0]) & (c <= ranges[-1][1]) if ranges else F.lit(False)
        return self.read(name).where(inside | c.isNull() if without_key else inside)

    def append(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df = _check_append_schema(df, self.schema(name), name)
        df.write.mode("append").parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as a new table; a folder store never deletes an existing one.

        Replacing a table in place would delete files and let readers see a
        partial table, so an existing table raises; use ``CatalogStore``, which
        swaps a table to new files in one catalog change.
        """
        if self.exists(name):
            raise ValueError(f"{name} exists; a folder store does not replace tables, use CatalogStore")
        df.write.parquet(self.path(name))

    def __repr__(self) -> str:
        return f"ParquetStore({self.root!r})"


class CatalogStore:
    """Tables of one catalog namespace, stored as Parquet.

    The namespace is created on first use, at ``location`` when one is given
    (a shared folder on a cluster). ``overwrite`` writes the new contents to a
    fresh folder and then repoints the table at it with one catalog change, so a
    reader sees either the old table or the new one, never a mix. Earlier
    folders are left in place for readers that are still scanning them.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str | None = None):
        self.spark = spark
        self.namespace = namespace
        self.location = location.rstrip("/") if location else None
        self._namespace_ready = False

    def full_name(self, name: str) -> str:
        return f"{quote_ident(self.namespace)}.{quote_ident(name)}"

    def ensure_namespace(self) -> None:
        if self._namespace_ready:
            return
        ddl = f"CREATE NAMESPACE IF NOT EXISTS {quote_ident(self.namespace)}"
        if self.location:
            ddl += f" LOCATION '{self.location}'"
        self.spark.sql(ddl)
        self._namespace_ready = True

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.full_name(name))

    def schema(self, name: str):
        return self.read(name).schema

    def max_value(self, name: str, column: str):
        """The largest non-NULL value of ``column`` and its text (None, None when there is none)."""
        return _max_value(self.read(name), column)

    def table_location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.full_name(name)}").where(
            "col_name = 'Location'").select("data_type").collect()
        return rows[0][0]

    def append(self, name: str, df: DataFrame) -> None:
        self.ensure_namespace()
        if self.exists(name):
            df = _check_append_schema(df, self.schema(name), name)
            df.write.mode("append").format("parquet").saveAsTable(self.full_name(name))
        else:
            df.write.format("parquet").saveAsTable(self.full_name(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, atomically for readers.

        The schema must stay the same (``SchemaMismatchError`` otherwise); no
        file is deleted.
        """
        self.ensure_namespace()
        if not self.exists(name):
            df.write.format("parquet").saveAsTable(self.full_name(name))
            return
        diffs = schema_differences(df.schema, self.schema(name))
        if diffs:
            raise SchemaMismatchError(name, diffs)
        parent = self.table_location(name).rstrip("/").rsplit("/", 1)[0]
        fresh = f"{parent}/{name}__{uuid.uuid4().hex[:12]}"
        df.select(*[quote_ident(f.name) for f in self.schema(name).fields]).write.parquet(fresh)
        self.spark.sql(f"ALTER TABLE {self.full_name(name)} SET LOCATION '{fresh}'")
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")

    def __repr__(self) -> str:
        return f"CatalogStore({self.namespace!r})"


class JdbcStore:
    """Tables of a relational database reached through JDBC.

    Reads split on a numeric or date column between bounds taken from the table
    itself, so executors read in parallel; filters on that column (such as the
    watermark) are pushed into the database. Credentials come from the caller
    (normally the environment) and are never logged.

    Writes commit per partition: a failed append can land high keys without low
    ones. Incremental loads therefore record their starting watermark first and
    resume from it (see ``sluice.operators.ingest.resume_load``).
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None,
                 schema: str | None = None, fetchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.db_schema = schema
        self.fetchsize = fetchsize

    def qualified(self, name: str) -> str:
        return f'"{self.db_schema}"."{name}"' if self.db_schema else f'"{name}"'

    def _reader(self):
        reader = self.spark.read.format("jdbc").option("url", self.url).option("fetchsize", self.fetchsize)
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        return reader

    def exists(self, name: str) -> bool:
        """Whether the database lists the table. A database that can't be asked raises:
        taken for a missing table, it would start a second first load."""
        where = f"TABLE_NAME = {sql_literal(name)}"
        if self.db_schema:
            where += f" AND TABLE_SCHEMA = {sql_literal(self.db_schema)}"
        query = f"SELECT COUNT(*) AS tables FROM INFORMATION_SCHEMA.TABLES WHERE {where}"
        return self._reader().option("query", query).load().first()[0] > 0

    def bounds(self, name: str, column: str, above=None):
        """Smallest and largest value of ``column`` (above ``above``), computed by the database."""
        where = f' WHERE "{column}" > {sql_literal(above)}' if above is not None else ""
        row = self._reader().option(
            "query", f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {self.qualified(name)}{where}'
        ).load().first()
        return row["lo"], row["hi"]

    def max_value(self, name: str, column: str):
        """The largest non-NULL value of ``column`` and its text, computed by the database."""
        _, hi = self.bounds(name, column)
        return hi, (None if hi is None else str(hi))

    def read(self, name: str, partition_column: str | None = None, num_partitions: int = 64,
             above=None) -> DataFrame:
        """Read a table, split into ``num_partitions`` ranges of ``partition_column``.

        With ``above`` only rows whose partition column is above it are read:
        the filter is sent to the database, and the ranges split the rows above
        it, so an incremental extract spreads its new rows over every partition
        instead of leaving the ranges below the watermark empty.
        """
        if above is not None and not partition_column:
            raise ValueError("'above' needs a partition_column")
        reader = self._reader().option("dbtable", self.qualified(name))
        if partition_column:
            lo, hi = self.bounds(name, partition_column, above)
            if lo is not None and hi is not None and lo != hi:
                reader = (reader.option("partitionColumn", partition_column)
                          .option("lowerBound", str(lo)).option("upperBound", str(hi))
                          .option("numPartitions", num_partitions))
        df = reader.load()
        if above is not None:
            df = df.where(F.col(quote_ident(partition_column)) > F.lit(above))
        return df

    def read_ranges(self, name: str, column: str, ranges, without_key: bool = False) -> DataFrame:
        """The rows in ``ranges``, (above, up to) pairs of ``column``: one query and one partition for each.

        With ``without_key`` one more query reads the rows where ``column`` is NULL.
        """
        return self.spark.read.jdbc(self.url, self.qualified(name), predicates=range_predicates(column, ranges, without_key),
                                    properties={**self.properties, "fetchsize": str(self.fetchsize)})

    def ensure_namespace(self) -> None:
        """Create the schema if the database lacks it, through Spark's JDBC catalog."""
        if self.db_schema is None:
            return
        catalog = f"jdbc_{uuid.uuid4().hex[:10]}"
        settings = {"": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog", ".url": self.url,
                    **{f".{k}": v for k, v in self.properties.items()}}
        for name, value in settings.items():
            self.spark.conf.set(f"spark.sql.catalog.{catalog}{name}", value)
        try:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{quote_ident(self.db_schema)}")
        finally:
            for name in settings:
                self.spark.conf.unset(f"spark.sql.catalog.{catalog}{name}")

    def schema(self, name: str):
        return self._reader().option("query", f"SELECT * FROM {self.qualified(name)} WHERE 1 = 0").load().schema

    def append(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df = _check_append_schema(df, self.schema(name), name)
        else:
            self.ensure_namespace()
        writer = df.write.format("jdbc").mode("append").option("url", self.url).option(
            "dbtable", self.qualified(name))
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()

    def overwrite(self, name: str, df: DataFrame) -> None:
        writer = df.write.format("jdbc").mode("overwrite").option("url", self.url).option(
            "dbtable", self.qualified(name)).option("truncate", "true")
        for key, value in self.properties.items():
            writer = writer.option(key, value)
        writer.save()

    def __repr__(self) -> str:
        return f"JdbcStore(schema={self.db_schema!r})"
