import datetime as dt

import pytest
from pyspark.sql import functions as F

from sluice.sources.catalogue import table_schema
from sluice.streaming import ingest as streams
from sluice.streaming.current import current_rows, stream_current_rows
from sluice.streaming.waiting import stream_known_references, waiting_rows

SCHEMA = table_schema("inventory")
T0 = dt.datetime(2026, 1, 1)


def _rows(ids):
    return [(i, None if i is None else i % 3, 1, T0 - dt.timedelta(days=i or 0)) for i in ids]


def _drop(spark, folder, ids):
    spark.createDataFrame(_rows(ids), SCHEMA).repartition(2).write.mode("append").parquet(folder)


def _wait(query):
    query.awaitTermination()
    assert query.exception() is None


def test_stream_ingest_restarts_without_repeats(spark, scratch):
    arrivals, landing, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _drop(spark, arrivals, [1, 2, 2, None])
    _wait(streams.stream_ingest(spark, arrivals, SCHEMA, landing, checkpoint, max_files_per_trigger=1))
    _drop(spark, arrivals, [3, 1000])  # a late row: its timestamp is far older
    _wait(streams.stream_ingest(spark, arrivals, SCHEMA, landing, checkpoint, max_files_per_trigger=1))
    _wait(streams.stream_ingest(spark, arrivals, SCHEMA, landing, checkpoint))
    got = sorted((r.inventory_id for r in streams.read_landed(spark, landing).collect()),
                 key=lambda v: (v is not None, v))
    assert got == [None, 1, 2, 2, 3, 1000]


def test_checked_stream_counts_each_batch_once(spark, scratch):
    arrivals, landing, report, checkpoint = (f"{scratch}/in", f"{scratch}/out", f"{scratch}/report",
                                             f"{scratch}/ckpt")
    film = spark.createDataFrame([(0,), (1,), (None,)], "film_id BIGINT")

    def checks(batch):
        return streams.inventory_batch_counts(batch, film)

    _drop(spark, arrivals, [1, 2, None, 5])
    _wait(streams.stream_ingest_with_checks(spark, arrivals, SCHEMA, landing, report, checkpoint, checks,
                                            max_files_per_trigger=1))
    _drop(spark, arrivals, [None, 8])
    _wait(streams.stream_ingest_with_checks(spark, arrivals, SCHEMA, landing, report, checkpoint, checks))
    expected = {"row_count": 6, "null_inventory_id": 2, "null_film_id": 2, "unknown_film": 3}
    assert {r.check_name: r.observed for r in streams.running_report(spark, report).collect()} == expected
    # Replaying a finished batch, as after a failure, changes nothing.
    streams.land_and_check_batch(spark.createDataFrame(_rows([1, 2]), SCHEMA), 0, SCHEMA, landing, report, checks)
    assert {r.check_name: r.observed for r in streams.running_report(spark, report).collect()} == expected
    assert streams.landed_batches(spark, landing, SCHEMA).count() == 6


def test_batch_cut_off_half_way_is_written_again_in_full(spark, scratch):
    landing, report = f"{scratch}/out", f"{scratch}/report"
    film = spark.createDataFrame([(0,), (1,)], "film_id BIGINT")
    whole = spark.createDataFrame(_rows(range(1, 101)), SCHEMA)
    whole.where("inventory_id <= 25").write.parquet(f"{landing}/rows/batch_id=0/attempt=stopped")
    for _ in range(2):
        streams.land_and_check_batch(whole, 0, SCHEMA, landing, report, lambda b: streams.inventory_batch_counts(b, film))
    landed = streams.landed_batches(spark, landing, SCHEMA)
    assert sorted(r.inventory_id for r in landed.collect()) == list(range(1, 101))
    assert {r.check_name: r.observed for r in streams.running_report(spark, report).collect()} == {
        "row_count": 100, "null_inventory_id": 0, "null_film_id": 0, "unknown_film": 33}


def test_key_counts_span_batches_and_restarts(spark, scratch):
    arrivals, repeats, checkpoint = f"{scratch}/in", f"{scratch}/rep", f"{scratch}/ckpt"
    _drop(spark, arrivals, [1, 2, None, None])
    _wait(streams.stream_key_counts(spark, arrivals, SCHEMA, "inventory_id", repeats, checkpoint,
                                    max_files_per_trigger=1))
    _drop(spark, arrivals, [1, 3, 1])
    _wait(streams.stream_key_counts(spark, arrivals, SCHEMA, "inventory_id", repeats, checkpoint,
                                    max_files_per_trigger=1))
    got = streams.repeated_keys(spark, repeats, "inventory_id", SCHEMA["inventory_id"].dataType)
    assert sorted(tuple(r) for r in got.where(F.col("n") >= 2).collect()) == [(1, 3)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_late_rows_never_win_whatever_the_order_of_the_files(spark, scratch, order):
    early, late = T0, T0 + dt.timedelta(hours=1)
    files = [[(1, 10, 1, early), (2, 20, 1, late), (None, 1, 1, late)],
             [(1, None, 2, late), (2, 21, 9, early), (3, None, None, early)],
             [(1, 7, 1, late), (1, 10, 1, early), (2, 20, 1, late)]]
    arrivals, states, checkpoint = f"{scratch}/in", f"{scratch}/states", f"{scratch}/ckpt"
    for n in order:  # each file is a run of its own: the stream restarts from its checkpoint
        spark.createDataFrame(files[n], SCHEMA).coalesce(1).write.mode("append").parquet(arrivals)
        _wait(stream_current_rows(spark, arrivals, SCHEMA, "inventory_id", "last_update", states, checkpoint))
    found = current_rows(spark, states, SCHEMA, "inventory_id", "last_update")
    assert found.columns == SCHEMA.fieldNames()
    assert sorted(map(tuple, found.collect())) == [(1, 7, 2, late), (2, 20, 1, late), (3, None, None, early)]


def test_rows_land_once_their_film_has_arrived(spark, scratch):
    films, copies, landing, checkpoint = (f"{scratch}/{n}" for n in ("films", "copies", "landed", "ckpt"))
    film_schema = table_schema("film")

    def run(film_ids, rows):
        spark.createDataFrame([(i, "t", None, None, None, T0) for i in film_ids], film_schema).coalesce(1).write.mode("append").parquet(films)
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(copies)
        _wait(stream_known_references(spark, copies, SCHEMA, films, film_schema, "film_id", landing, checkpoint))
        landed = streams.read_landed(spark, landing)
        waiting = waiting_rows(spark.read.parquet(copies), landed, "film_id")
        return [sorted((r.inventory_id for r in df.collect())) for df in (landed, waiting)]

    assert run([1, 1], [(10, 1, 1, T0), (20, 2, 1, T0), (30, None, 1, T0)]) == [[10], [20, 30]]
    assert run([1, None], [(20, 2, 1, T0), (11, 1, 1, T0)]) == [[10, 11], [20, 20, 30]]
    assert run([2, 3, 1], [(40, 4, 1, T0)]) == [[10, 11, 20, 20], [30, 40]]
