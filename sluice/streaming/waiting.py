"""Stream rows together with those they refer to, and land each only once its reference has arrived.

Both sides are joined as streams. The join keeps rows of either side in its state for as long as it takes, so it does not
matter which arrives first. A key that very many rows refer to is spread over several parts of the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.streaming.ingest import ROCKSDB_PROVIDER, read_arrivals, start_stream


def stream_known_references(spark: SparkSession, source_dir: str, schema: T.StructType, parent_dir: str, parent_schema: T.StructType,
                            key: str, landing_dir: str, checkpoint_dir: str, spread: int = 8, max_files_per_trigger: int | None = None,
                            available_now: bool = True, processing_time: str | None = None, rocksdb_state: bool = True) -> StreamingQuery:
    """Append each arriving row of ``source_dir`` to ``landing_dir`` once a row of ``parent_dir`` with its ``key`` has arrived.

    However often a parent is repeated, a row lands as often as it arrived. Rows without a key never land. Read the landed rows
    with ``read_landed`` and the others with ``waiting_rows``. The state grows with the rows and parents that arrived.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    parents = (read_arrivals(spark, parent_dir, parent_schema, max_files_per_trigger).where(F.col(key).isNotNull())
               .select(F.col(key).alias("__parent")).dropDuplicates(["__parent"])
               .withColumn("__parent_part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))))
    rows = (read_arrivals(spark, source_dir, schema, max_files_per_trigger).where(F.col(key).isNotNull())
            .withColumn("__part", F.pmod(F.xxhash64(*schema.fieldNames()), F.lit(spread)).cast("int")))
    known = rows.join(parents, (F.col(key) == F.col("__parent")) & (F.col("__part") == F.col("__parent_part")))
    writer = known.select(*schema.fieldNames()).writeStream.format("parquet").option("path", landing_dir).outputMode("append")
    return start_stream(writer, checkpoint_dir, available_now, processing_time)


def waiting_rows(arrived: DataFrame, landed: DataFrame, key: str) -> DataFrame:
    """The arrived rows that have not landed: no row with their ``key`` has."""
    keys = landed.select(F.col(key).alias("__landed")).distinct()
    return arrived.join(keys, F.col(key) == F.col("__landed"), "left_anti")
