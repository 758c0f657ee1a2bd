import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sluice.functions.schema import SchemaMismatchError
from sluice.operators import ingest
from sluice.sources.stores import CatalogStore, ParquetStore
from sluice.session import run_dir, unique_name

SCHEMA = "id BIGINT, v STRING"


def _ids(df):
    return sorted((r["id"] for r in df.collect()), key=lambda v: (v is not None, v))


@pytest.fixture(params=["parquet", "catalog"])
def store(request, spark, scratch):
    if request.param == "parquet":
        return ParquetStore(spark, scratch)
    return CatalogStore(spark, unique_name("landing_test"), location=scratch)


def _source(spark, ids):
    return spark.createDataFrame([(i, f"v{i}") for i in ids], SCHEMA)


@pytest.mark.parametrize("before, source, after", [
    (None, [0, 1, 2], [0, 1, 2]),             # first load
    ([0, 1, 2], [0, 1, 2], [0, 1, 2]),        # a repeat adds nothing
    ([0], [0, 1], [0, 1]),                    # a watermark of 0 is a watermark
    ([None, 1], [None, 1, 2], [None, 1, 2]),  # a landed NULL key is ignored
    ([1, 5], [1, 3, 5, 6], [1, 5, 6]),        # the late key 3 is missed
    ([None], [None, 1], [None, None, 1]),     # only NULL keys landed: a first load
])
def test_load_scenarios(spark, store, before, source, after):
    if before is not None:
        store.append("raw_t", _source(spark, before))
    result = ingest.incremental_load(_source(spark, source), store, "raw_t", "id")
    assert _ids(store.read("raw_t")) == after
    assert result.rows_loaded == len(after) - len(before or [])


def test_empty_source_creates_an_empty_table(spark, store):
    result = ingest.incremental_load(_source(spark, []), store, "raw_t", "id")
    assert result.rows_loaded == 0 and result.watermark_after is None
    assert store.exists("raw_t")
    assert store.read("raw_t").count() == 0
    assert store.schema("raw_t").simpleString() == "struct<id:bigint,v:string>"


def test_repeated_source_rows_land_as_often_as_they_occur(spark, store):
    result = ingest.incremental_load(_source(spark, [1, 1, 2]), store, "raw_t", "id")
    assert result.rows_loaded == 3
    assert _ids(store.read("raw_t")) == [1, 1, 2]


def test_audit_watermarks_are_decimal_text(spark, store):
    store.append("raw_t", _source(spark, [7]))
    result = ingest.incremental_load(_source(spark, [7, 12]), store, "raw_t", "id")
    assert (result.watermark_before, result.watermark_after, result.rows_loaded) == ("7", "12", 1)


def test_schema_mismatch_raises_and_writes_nothing(spark, store):
    store.append("raw_t", _source(spark, [1]))
    wider = spark.createDataFrame([(2, "x", 1)], "id BIGINT, v STRING, extra INT")
    with pytest.raises(SchemaMismatchError):
        ingest.incremental_load(wider, store, "raw_t", "id")
    retyped = spark.createDataFrame([(2, 1)], "id BIGINT, v INT")
    with pytest.raises(SchemaMismatchError):
        ingest.incremental_load(retyped, store, "raw_t", "id")
    assert _ids(store.read("raw_t")) == [1]


def test_unreadable_target_raises(spark, scratch):
    store = ParquetStore(spark, scratch)
    spark.createDataFrame([("x",)], "other STRING").write.parquet(store.path("raw_t"))
    with pytest.raises(SchemaMismatchError):
        ingest.incremental_load(_source(spark, [1]), store, "raw_t", "id")


def test_append_matches_columns_by_name(spark, store):
    store.append("raw_t", _source(spark, [1]))
    store.append("raw_t", spark.createDataFrame([("v2", 2)], "v STRING, id BIGINT"))
    assert sorted(tuple(r) for r in store.read("raw_t").collect()) == [(1, "v1"), (2, "v2")]


def test_watermark_works_for_text_and_dates(spark, scratch):
    store = ParquetStore(spark, scratch)
    days = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),)], "d DATE")
    store.append("raw_d", days.limit(1))
    result = ingest.incremental_load(days, store, "raw_d", "d")
    assert result.rows_loaded == 1 and result.watermark_after == "2024-02-01"


def test_resume_lands_each_missing_row_once(spark):
    rng = random.Random(5)
    for trial in range(3):
        store = ParquetStore(spark, run_dir(spark, "resume"))
        log = ingest.LoadLog(store)
        landed = [(1, "a"), (2, "b")]
        pending = [(i, f"v{i}") for i in range(3, 12)] + [(5, "v5"), (None, "n")] * (trial % 2)
        store.append("raw_t", spark.createDataFrame(landed, SCHEMA))
        source = spark.createDataFrame(landed + pending, SCHEMA)
        mark, text = ingest.watermark_value(store.read("raw_t"), "id")
        log.start("raw_t", text)
        # The stopped run wrote an arbitrary part of its rows, each at most once.
        above = [r for r in pending if r[0] is not None]
        part = rng.sample(sorted(set(above)), rng.randint(0, len(set(above))))
        if part:
            store.append("raw_t", spark.createDataFrame(part, SCHEMA))
        ingest.resume_load(source, store, "raw_t", "id", log)
        expected = sorted(landed + above)
        assert sorted(tuple(r) for r in store.read("raw_t").collect()) == expected
        assert ingest.resume_load(source, store, "raw_t", "id", log) is None


def _brute_force_backfill(source_rows, landed_rows, first, last):
    target = list(landed_rows)
    run = first
    while run <= last:
        snapshot = [r for r in source_rows if r[2] < run]
        keys = [r[0] for r in target if r[0] is not None]
        mark = max(keys) if keys else None
        target += [r for r in snapshot if mark is None or (r[0] is not None and r[0] > mark)]
        run += dt.timedelta(hours=1)
    return target


@pytest.mark.parametrize("seed, with_landed", [(1, True), (2, True), (3, False), (4, False)])
def test_backfill_equals_running_each_load(spark, seed, with_landed):
    rng = random.Random(seed)
    first, last = dt.datetime(2026, 4, 1, 1), dt.datetime(2026, 4, 3, 0)
    base = dt.datetime(2026, 3, 31, 20)
    source = []
    for _ in range(60):
        key = rng.choice([None] + list(range(1, 40)))
        at = base + dt.timedelta(minutes=rng.randint(0, 60 * 60))
        source.append((key, f"r{rng.randint(0, 9)}", at))
    source.append((25, "on the hour", dt.datetime(2026, 4, 2, 5)))
    landed = [(k, "old", base) for k in (3, 9, 12)] if with_landed else []
    schema = "id BIGINT, v STRING, changed TIMESTAMP_NTZ"
    appended = ingest.backfill_hourly(spark.createDataFrame(source, schema), spark.createDataFrame(landed, schema),
                                      "id", "changed", first, last)
    got = sorted(landed + [tuple(r) for r in appended.collect()], key=str)
    assert got == sorted(_brute_force_backfill(source, landed, first, last), key=str)


def test_full_refresh_swaps_the_table_atomically(spark, scratch):
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    store.append("raw_t", _source(spark, [1, 1, 2]))
    reader = store.read("raw_t")
    ingest.full_refresh(_source(spark, [2, 3]), store, "raw_t")
    assert _ids(store.read("raw_t")) == [2, 3]
    assert _ids(spark.table(store.full_name("raw_t"))) == [2, 3]
    assert reader.count() in (2, 3)


def test_cast_columns_keeps_order_and_values(spark):
    df = spark.createDataFrame([(7, 2001, "x"), (None, None, "y")], "id BIGINT, year INT, t STRING")
    out = ingest.cast_columns(df, {"id": "string", "year": "bigint"})
    assert out.schema.simpleString() == "struct<id:string,year:bigint,t:string>"
    assert sorted(tuple(r) for r in out.collect() if r.id) == [("7", 2001, "x")]
    with pytest.raises(ValueError):
        ingest.cast_columns(df, {"nope": "int"})


def test_ordered_page_puts_null_keys_first(spark):
    df = spark.createDataFrame([(i,) for i in [5, None, 3, 1, 4, 2]], "id BIGINT")
    assert [r.id for r in ingest.ordered_page(df, "id", 1, 3).collect()] == [1, 2, 3]


def test_high_watermark_ignores_nulls(spark):
    df = spark.createDataFrame([(None,), (4,), (4,)], "id BIGINT")
    assert ingest.high_watermark(df, "id", "t").first().watermark == 4
    assert ingest.high_watermark(df.where(F.col("id").isNull()), "id").first().watermark is None


def test_watermark_from_the_log_matches_the_table(spark, scratch):
    store = ParquetStore(spark, scratch)
    log = ingest.LoadLog(store)
    first = ingest.incremental_load(_source(spark, [1, 2]), store, "raw_t", "id", log, watermark_from="log")
    assert first.watermark_before is None
    second = ingest.incremental_load(_source(spark, [1, 2, 5]), store, "raw_t", "id", log, watermark_from="log")
    assert (second.watermark_before, second.watermark_after, second.rows_loaded) == ("2", "5", 1)
    # An unfinished load is finished first; the log then vouches for the new maximum.
    log.start("raw_t", "5")
    store.append("raw_t", _source(spark, [9]))
    third = ingest.incremental_load(_source(spark, [9, 10]), store, "raw_t", "id", log, watermark_from="log")
    assert (third.watermark_before, third.rows_loaded) == ("10", 0)
    assert _ids(store.read("raw_t")) == [1, 2, 5, 9, 10]


def test_fixed_upper_bound_loads_the_same_rows(spark, store):
    store.append("raw_t", _source(spark, [1]))
    result = ingest.incremental_load(_source(spark, [1, 2, 3, None]), store, "raw_t", "id", fix_upper_bound=True)
    assert (result.rows_loaded, result.watermark_after) == (2, "3")
    assert _ids(store.read("raw_t")) == [1, 2, 3]


def test_sql_literals_for_database_queries():
    from sluice.sources.stores import sql_literal
    assert sql_literal(5) == "5"
    assert sql_literal("O'Hara") == "'O''Hara'"
    assert sql_literal(dt.date(2024, 1, 2)) == "'2024-01-02'"
    assert sql_literal(dt.datetime(2024, 1, 2, 3, 4, 5)) == "'2024-01-02T03:04:05'"
    assert sql_literal(None) == "NULL"


def test_store_max_value(spark, store):
    store.append("raw_t", _source(spark, [3, None, 11]))
    assert store.max_value("raw_t", "id") == (11, "11")


def test_next_load_finishes_a_stopped_one_first(spark, scratch):
    store = ParquetStore(spark, scratch)
    log = ingest.LoadLog(store)
    store.append("raw_t", _source(spark, [1, 2]))
    log.start("raw_t", "2")
    store.append("raw_t", _source(spark, [5]))  # the stopped run landed only its highest key
    result = ingest.incremental_load(_source(spark, [1, 2, 3, 4, 5, 6]), store, "raw_t", "id", log)
    assert _ids(store.read("raw_t")) == [1, 2, 3, 4, 5, 6]
    assert result.watermark_before == "6" and result.rows_loaded == 0
    assert log.unfinished("raw_t") is None


def _table(spark, *ids):
    return spark.createDataFrame([(i, f"row {i}") for i in ids], "id long, name string")


def _landed(store, name="t"):
    return sorted((r.id for r in store.read(name).collect()), key=str)


def test_bounded_first_load_keeps_rows_without_a_key(spark, scratch):
    store = ParquetStore(spark, scratch)
    ingest.incremental_load(_table(spark, 1, 2, None), store, "t", "id", fix_upper_bound=True)
    ingest.incremental_load(_table(spark, 1, 2, 3, None), store, "t", "id", fix_upper_bound=True)
    assert _landed(store) == [1, 2, 3, None]


def test_source_read_from_the_load_start_recovers_a_stopped_load(spark, scratch):
    store = ParquetStore(spark, scratch)
    log = ingest.LoadLog(store)
    ingest.incremental_load(_table(spark, 1, 2), store, "t", "id", log)
    log.start("t", "2")
    store.append("t", _table(spark, 5))  # all that the stopped load wrote of 3, 4 and 5
    start = ingest.load_start(store, "t", "id", log)
    assert start == 2
    ingest.incremental_load(_table(spark, 1, 2, 3, 4, 5).where(f"id > {start}"), store, "t", "id", log, fix_upper_bound=True)
    assert _landed(store) == [1, 2, 3, 4, 5] and ingest.load_start(store, "t", "id", log) == 5


def test_load_by_log_after_a_full_refresh_adds_nothing(spark, scratch):
    store = CatalogStore(spark, unique_name("refresh"), location=scratch)
    log, source = ingest.LoadLog(store), _table(spark, 1, 2, 3, 4)
    ingest.incremental_load(_table(spark, 1, 2), store, "t", "id", log)
    ingest.full_refresh(source, store, "t", "id", log)
    assert ingest.incremental_load(source, store, "t", "id", log, watermark_from="log").rows_loaded == 0
    assert _landed(store) == [1, 2, 3, 4]


def test_unreachable_database_is_not_a_missing_table(spark):
    from sluice.sources.stores import JdbcStore
    with pytest.raises(Exception):
        JdbcStore(spark, "jdbc:nowhere:none").exists("t")


def test_load_that_stopped_before_it_made_the_table_completes(spark, store):
    log = ingest.LoadLog(store)
    log.start("t", None)
    result = ingest.incremental_load(_table(spark, 1, 2, None), store, "t", "id", log)
    assert _landed(store) == [1, 2, None] and result.rows_loaded == 0 and log.unfinished("t") is None


def test_row_changed_after_a_stopped_load_lands_once(spark, store):
    log = ingest.LoadLog(store)
    store.append("t", _table(spark, 1))
    log.start("t", "1")
    store.append("t", _table(spark, 2, 3))
    source = spark.createDataFrame([(1, "row 1"), (2, "changed"), (3, "row 3"), (3, "row 3"), (3, "new"), (4, "row 4")],
                                   "id long, name string")
    ingest.resume_load(source, store, "t", "id", log)
    landed = sorted(tuple(r) for r in store.read("t").collect())
    assert [r for r in landed if r[0] != 3] == [(1, "row 1"), (2, "row 2"), (4, "row 4")]
    assert [r for r in landed if r[0] == 3] == [(3, "new"), (3, "row 3"), (3, "row 3")]


def test_refresh_reports_watermarks_and_ends_stopped_loads(spark, scratch):
    store = CatalogStore(spark, unique_name("refresh_audit"), location=scratch)
    log = ingest.LoadLog(store)
    store.append("t", _table(spark, 1, None))
    log.start("t", None)  # a load that never finished
    result = ingest.full_refresh(_table(spark, 5, 7, 7, None), store, "t", "id", log)
    assert result.as_row() == ("t", "1", "7", 4) and log.unfinished("t") is None
    assert ingest.full_refresh(_table(spark, 5).limit(0), store, "t", "id", log).as_row() == ("t", "7", None, 0)
