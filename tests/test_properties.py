"""Properties checked on generated inputs."""

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.operators import checks, ingest
from sluice.session import run_dir
from sluice.sources.stores import ParquetStore

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
SCHEMA = "id BIGINT, v STRING"


@SLOW
@given(keys=st.lists(st.integers(0, 50), min_size=1, max_size=30, unique=True),
       cuts=st.lists(st.integers(0, 30), max_size=3))
def test_loading_ascending_slices_in_order_rebuilds_the_source(spark, keys, cuts):
    keys = sorted(keys)
    store = ParquetStore(spark, run_dir(spark, "prop"))
    bounds = sorted({min(c, len(keys)) for c in cuts} | {len(keys)})
    for end in bounds:
        seen = spark.createDataFrame([(k, f"v{k}") for k in keys[:end]], SCHEMA)
        ingest.incremental_load(seen, store, "raw_t", "id")
    assert sorted(r.id for r in store.read("raw_t").collect()) == keys


@SLOW
@given(child=st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=12),
       parent=st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=8))
def test_not_in_equals_sql(spark, child, parent):
    child_df = spark.createDataFrame([(k, str(i)) for i, k in enumerate(child)], SCHEMA)
    parent_df = spark.createDataFrame([(k, "p") for k in parent], SCHEMA)
    got = sorted(r.v for r in checks.not_in(child_df, parent_df, "id").collect())
    con = duckdb.connect()
    con.execute("CREATE TABLE c (id BIGINT, v VARCHAR)")
    con.execute("CREATE TABLE p (id BIGINT)")
    if child:
        con.executemany("INSERT INTO c VALUES (?, ?)", [(k, str(i)) for i, k in enumerate(child)])
    if parent:
        con.executemany("INSERT INTO p VALUES (?)", [(k,) for k in parent])
    expected = sorted(r[0] for r in con.execute("SELECT v FROM c WHERE id NOT IN (SELECT id FROM p)").fetchall())
    assert got == expected
    assert checks.not_in_count(child_df, parent_df, "id").first().observed == len(expected)


def test_a_failed_write_lands_nothing(spark, scratch):
    store = ParquetStore(spark, scratch)
    store.append("raw_t", spark.createDataFrame([(1, "a")], SCHEMA))
    # The value "x" fails the ANSI cast while the rows are being written.
    broken = spark.createDataFrame([(2, "5"), (3, "x")], SCHEMA).withColumn(
        "v", F.col("v").cast("int").cast("string"))
    with pytest.raises(Exception):
        ingest.incremental_load(broken, store, "raw_t", "id")
    assert sorted(r.id for r in store.read("raw_t").collect()) == [1]
