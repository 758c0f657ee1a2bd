"""The current state of each key while rows stream in, whatever order they arrive in.

The latest version of every key is kept in the state store. A row that arrives after a newer one changes nothing,
nor does one that is delivered twice. Each batch records the states it changed; as a state only ever moves to a later
version, the greatest recorded one is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.latest import latest_states, merged_states, state_values
from sluice.streaming.ingest import ROCKSDB_PROVIDER, read_arrivals, read_batches, start_stream, write_batch


def _state_schema(schema: T.StructType, key: str, changed_at: str) -> T.StructType:
    others = [f for f in schema.fields if f.name not in (key, changed_at)]
    return T.StructType([schema[key], schema[changed_at],
                         *[T.StructField(f.name, T.StructType([schema[changed_at], f])) for f in others]])


def stream_current_rows(spark: SparkSession, source_dir: str, schema: T.StructType, key: str, changed_at: str,
                        states_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, processing_time: str | None = None,
                        rocksdb_state: bool = True) -> StreamingQuery:
    """Keep the latest version of every non-NULL ``key``; read it with ``current_rows``.

    The state grows with the number of keys. ``rocksdb_state`` keeps it on local disk rather than on the heap; its
    partition count is fixed by ``spark.sql.shuffle.partitions`` at the first start.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    states = latest_states(read_arrivals(spark, source_dir, schema, max_files_per_trigger), [key], changed_at)
    writer = states.writeStream.outputMode("update").foreachBatch(lambda batch, batch_id: write_batch(batch, states_dir, batch_id))
    return start_stream(writer, checkpoint_dir, available_now, processing_time)


def current_rows(spark: SparkSession, states_dir: str, schema: T.StructType, key: str, changed_at: str) -> DataFrame:
    """One row for each key seen so far, with the columns of ``schema``."""
    states = read_batches(spark, states_dir, _state_schema(schema, key, changed_at))
    return state_values(merged_states(states, [key]), schema.fieldNames(), [key], changed_at)
