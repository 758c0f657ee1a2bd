"""Land arriving files as a stream, check each micro-batch, count keys across batches.

All three jobs read a folder of arriving Parquet files with a declared schema
and keep a checkpoint, so a stopped job restarts where it left off:

* ``stream_ingest`` appends every arriving row to a landing folder through the
  file sink, whose commit log makes a restart land no file twice;
* ``stream_ingest_with_checks`` lands each micro-batch into its own folder and
  records that batch's check counts. The running report is their sum;
* ``stream_key_counts`` keeps a count per key in the state store and records,
  per batch, the keys whose count has reached two or more.

The last two write each attempt at a batch to a folder of its own and then record
it as finished. Readers see recorded attempts only, so a batch that was cut off
half-way is written again in full, and a finished one is never written twice.

Unlike the watermark load, the file stream lands late rows whatever their key or
timestamp: a file is new or it is not.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.checks import distinct_keys

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("observed", T.LongType()),
])


def read_arrivals(spark: SparkSession, source_dir: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``source_dir``, schema declared up front."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_stream(writer, checkpoint_dir: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_ingest(spark: SparkSession, source_dir: str, schema: T.StructType, landing_dir: str,
                  checkpoint_dir: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Append every arriving row to ``landing_dir`` (Parquet), exactly once.

    With ``available_now`` the query processes what has arrived, in batches of
    at most ``max_files_per_trigger`` files, and stops; give ``processing_time``
    (for example ``"1 hour"``) to keep it running on a schedule instead.
    """
    stream = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", landing_dir).outputMode("append")
    return start_stream(writer, checkpoint_dir, available_now, processing_time)


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The rows a file sink has committed (its log hides files of unfinished batches)."""
    return spark.read.parquet(landing_dir)


def static_key_set(df: DataFrame, column: str, path: str) -> DataFrame:
    """The distinct non-NULL values of ``column``, written once to ``path`` and read back.

    A stream checks every micro-batch against the same static table; reading
    its key set from one stored copy spares recomputing it for each batch.
    """
    df.where(F.col(column).isNotNull()).select(column).distinct().write.parquet(path)
    return df.sparkSession.read.parquet(path)


def inventory_batch_counts(batch: DataFrame, film_keys: DataFrame) -> DataFrame:
    """The checks of one micro-batch of inventory rows, one row per check.

    ``film_keys`` holds the known film ids (see ``static_key_set``); a film id
    absent from it is unknown. All four counts come from one grouping of the
    batch by film id, joined once with the known ids.
    """
    per_film = batch.groupBy(F.col("film_id").alias("__film")).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(F.col("inventory_id").isNull()).alias("__null_inventory"))
    known = distinct_keys(film_keys, ["film_id"], "__known").withColumn("__is_known", F.lit(True))
    joined = per_film.join(known, per_film["__film"] == known["__known0"], "left_outer")

    def total(value, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0)).cast("bigint")

    counts = joined.agg(
        total(F.col("__n")).alias("row_count"),
        total(F.col("__null_inventory")).alias("null_inventory_id"),
        total(F.col("__n"), F.col("__film").isNull()).alias("null_film_id"),
        total(F.col("__n"), F.col("__film").isNotNull() & F.col("__is_known").isNull()).alias("unknown_film"))
    return counts.selectExpr(
        "stack(4, 'row_count', row_count, 'null_inventory_id', null_inventory_id, "
        "'null_film_id', null_film_id, 'unknown_film', unknown_film) AS (check_name, observed)")


def _is_finished(spark: SparkSession, folder: str, batch_id: int) -> bool:
    try:
        return not spark.read.schema("attempt string").parquet(f"{folder}/finished/batch_id={batch_id}").isEmpty()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write a batch's rows unless an earlier attempt finished it.

    The record of a finished attempt is one row in one file, so it is there as a
    whole or not at all.
    """
    spark = df.sparkSession
    if _is_finished(spark, folder, batch_id):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{folder}/rows/batch_id={batch_id}/attempt={attempt}")
    record = spark.range(0, 1, 1, 1).select(F.lit(attempt).alias("attempt"))
    record.write.mode("append").parquet(f"{folder}/finished/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, batch_id: int | None = None) -> DataFrame:
    """The rows of all finished batches in ``folder``, or of one of them."""
    keys = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    rows = spark.read.schema(T.StructType([*schema.fields, *keys])).parquet(f"{folder}/rows")
    finished = spark.read.schema(T.StructType(keys)).parquet(f"{folder}/finished")
    if batch_id is not None:
        rows, finished = (df.where(F.col("batch_id") == batch_id) for df in (rows, finished))
    finished = finished.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    # One row a batch.
    return rows.join(F.broadcast(finished), ["batch_id", "attempt"], "left_semi").select(*schema.fieldNames())


def land_and_check_batch(batch: DataFrame, batch_id: int, schema: T.StructType, landing_dir: str,
                         report_dir: str, batch_checks) -> None:
    """Land one micro-batch and record its counts; running it again changes nothing.

    A batch replayed after a failure is written again only if no attempt at it
    finished; nothing is deleted.
    """
    write_batch(batch, landing_dir, batch_id)
    landed = read_batches(batch.sparkSession, landing_dir, schema, batch_id)
    write_batch(batch_checks(landed).coalesce(1), report_dir, batch_id)


def stream_ingest_with_checks(spark: SparkSession, source_dir: str, schema: T.StructType,
                              landing_dir: str, report_dir: str, checkpoint_dir: str,
                              batch_checks, max_files_per_trigger: int | None = None,
                              available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Land every micro-batch and record its check counts, idempotently per batch.

    ``batch_checks(batch_df) -> DataFrame(check_name, observed)`` computes the
    counts of one batch. They are taken from the landed rows, read back, so they
    describe what landed. Read the rows with ``landed_batches`` and the counts
    with ``running_report``: the folders may also hold unfinished attempts.
    """

    def land_and_check(batch: DataFrame, batch_id: int) -> None:
        land_and_check_batch(batch, batch_id, schema, landing_dir, report_dir, batch_checks)

    stream = read_arrivals(spark, source_dir, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(land_and_check)
    return start_stream(writer, checkpoint_dir, available_now, processing_time)


def running_report(spark: SparkSession, report_dir: str) -> DataFrame:
    """The running report: each check's counts summed over all recorded batches."""
    return (read_batches(spark, report_dir, REPORT_SCHEMA)
            .groupBy("check_name").agg(F.sum("observed").cast("bigint").alias("observed")))


def landed_batches(spark: SparkSession, landing_dir: str, schema: T.StructType) -> DataFrame:
    """Every row landed by ``stream_ingest_with_checks``."""
    return read_batches(spark, landing_dir, schema)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_key_counts(spark: SparkSession, source_dir: str, schema: T.StructType, key: str,
                      repeats_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True, processing_time: str | None = None,
                      rocksdb_state: bool = True) -> StreamingQuery:
    """Count every non-NULL key over the whole stream; record keys seen twice or more.

    The counts live in the state store (keyed by ``key``; RocksDB keeps large
    state off the heap), survive restarts through the checkpoint, and grow
    across batches, so a repeat arriving batches after its original is still
    counted. Each batch emits only the keys it updated; of those, the ones at two
    or more are written to ``repeats_dir``, once a batch; read them with
    ``repeated_keys``.

    One count per distinct key is kept, so the state grows with the number of
    keys: ``rocksdb_state`` selects the RocksDB state store, which keeps it on
    local disk rather than on the executor heap. A restarted query keeps the
    store its checkpoint was made with. The state's partition count is fixed by
    ``spark.sql.shuffle.partitions`` at the first start; size it for the key
    count before the first run.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)

    def record(updated: DataFrame, batch_id: int) -> None:
        write_batch(updated.where(F.col("n") >= 2), repeats_dir, batch_id)

    counts = (read_arrivals(spark, source_dir, schema, max_files_per_trigger)
              .where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    writer = counts.writeStream.outputMode("update").foreachBatch(record)
    return start_stream(writer, checkpoint_dir, available_now, processing_time)


def repeated_keys(spark: SparkSession, repeats_dir: str, key: str, key_type: T.DataType) -> DataFrame:
    """Keys found on two or more rows so far, with their latest count.

    Counts only grow, so a key's latest count is the largest recorded.
    """
    schema = T.StructType([T.StructField(key, key_type), T.StructField("n", T.LongType())])
    return (read_batches(spark, repeats_dir, schema)
            .groupBy(key).agg(F.max("n").alias("n")))
