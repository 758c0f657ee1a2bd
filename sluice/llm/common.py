"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.tokens import groups_of
from sluice.session import run_dir

#: Bytes of text that a Python task handles at once (a longer text is handled alone).
BLOCK_BYTES = 4 << 20

#: What parts words: ASCII white space.
SPACE = r"[\x20\x09-\x0D]"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Cuts the lineage with files that every executor can reach, so a lost executor
    costs no earlier work, and later readers see one fixed set of rows.
    """
    path = run_dir(df.sparkSession, label) + "/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def utf8(column: str | Column) -> Column:
    """The text as UTF-8 bytes; null becomes empty."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(b""))


def word_count(text: Column, separator: str = SPACE) -> Column:
    """How many runs of characters outside the class ``separator`` a text has; 0 for null.

    Splitting costs a fifth of what matching every word does.
    """
    at_edges = [F.substring(text, i, 1).rlike(separator).cast("long") for i in (1, -1)]
    return F.when(F.octet_length(text) > 0, F.size(F.split(text, separator + "+")) - at_edges[0] - at_edges[1]).otherwise(0).cast("long")


def same(left: Column, right: Column) -> Column:
    """Equality in which null equals null; still a hash or merge join key."""
    return left.eqNullSafe(right)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, so that added columns can't clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]) if df.columns else F.struct(F.lit(None).alias("_"))


def unpacked(df: DataFrame, struct: str, *added: str) -> list[Column]:
    """The fields of ``struct`` but those named like an added column, then the added columns."""
    taken = {a.lower() for a in added}
    fields = [f for f in df.schema[struct].dataType.names if f.lower() not in taken]
    return [F.col(f"{struct}.`{f}`") for f in fields] + [F.col(a) for a in added]


def hash_bucket(count: int, *columns: Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(count)).cast("int")


def map_texts(df: DataFrame, text: Column, function: Callable[[list[bytes]], list], added: str,
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Append to ``df`` the columns (DDL ``added``) that ``function`` computes from texts.

    ``function`` gets the UTF-8 bytes of consecutive rows and returns one array for
    each added column. A column named ``text`` is only read, not returned.
    """
    new = T.StructType.fromDDL(added)
    rows = df.drop("text")
    names, new_names = list(rows.columns), new.names
    types = [pa.int64() if isinstance(f.dataType, T.LongType) else
             pa.int32() if isinstance(f.dataType, T.IntegerType) else
             pa.float64() if isinstance(f.dataType, T.DoubleType) else
             pa.bool_() if isinstance(f.dataType, T.BooleanType) else
             pa.string() if isinstance(f.dataType, T.StringType) else
             pa.binary() if isinstance(f.dataType, T.BinaryType) else None for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, end in groups_of(pc.binary_length(texts).to_pylist(), block_bytes):
                part = batch.slice(start, end - start)
                values = function(texts.slice(start, end - start).to_pylist())
                arrays = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + arrays, names=names + new_names)

    schema = T.StructType([*rows.schema.fields, *new.fields])
    return df.select(*rows.columns, utf8(text).alias("__text")).mapInArrow(run, schema)


def join_split(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` where ``right`` has one row a key, and some keys may hold much of ``left``.

    The key's hash as a second join key gives ``right`` a shuffle of its own even if it was just
    grouped by the key; adaptive execution can only split a large key between two plain shuffles.
    """
    right = right.withColumn("_part", F.xxhash64(key)).withColumnRenamed(key, "_key")
    on = (F.col(key) == F.col("_key")) & (F.xxhash64(F.col(key)) == F.col("_part"))
    return left.join(right, on, how).drop("_key", "_part")


def rows_with(df: DataFrame, keys: DataFrame, on, max_rows: int = 2_000_000) -> DataFrame:
    """The rows of ``df`` that match ``keys`` (a few numbers a row).

    Up to ``max_rows`` keys, by count, are broadcast, so that wide rows stay where they are; more are joined by a shuffle.
    """
    few = keys.limit(max_rows + 1).count() <= max_rows
    return df.join(F.broadcast(keys) if few else keys, on, "left_semi")
