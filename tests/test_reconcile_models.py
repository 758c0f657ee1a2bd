import pytest
from pyspark.sql import functions as F

from sluice.operators import models, reconcile
from sluice.sources.stores import CatalogStore, ParquetStore
from sluice.session import unique_name
from tests.fixtures import frame, tuples

SCHEMA = "id BIGINT, v STRING"


def test_reconcile_join_multiplies_duplicates(spark):
    source = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d"), (4, "e")], SCHEMA)
    target = spark.createDataFrame([(1, "x"), (1, "y"), (1, "y"), (None, "z"), (3, "w")], SCHEMA)
    got = tuples(reconcile.reconcile_join(source, target, "id"))
    naive = tuples(source.select("id").join(target, "id"))
    assert got == naive == [(1, "x"), (1, "x"), (1, "y"), (1, "y"), (1, "y"), (1, "y")]


def test_reconcile_join_actor_fixture(spark):
    got = reconcile.reconcile_join(frame(spark, "actor"), frame(spark, "raw_actor"), "actor_id")
    assert tuples(got) == [(0, "Ada", "Stone"), (1, "Bo", None)]


def test_reconcile_rows_statuses(spark):
    source = spark.createDataFrame([
        (1, "same"), (2, "new"), (3, "changed"), (4, "twice"), (4, "twice"), (6, None), (None, "n")], SCHEMA)
    target = spark.createDataFrame([
        (1, "same"), (3, "old"), (4, "twice"), (5, "deleted"), (6, None), (6, None), (None, "m")], SCHEMA)
    got = tuples(reconcile.reconcile_rows(source, target, "id"))
    assert got == [(2, "missing_in_target", 2 - 1, 0), (3, "changed", 1, 1), (4, "repeated", 2, 1),
                   (5, "missing_in_source", 0, 1), (6, "repeated", 1, 2)]


def test_missed_late_keys(spark):
    source = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (5, "c"), (9, "d"), (None, "e")], SCHEMA)
    landed = spark.createDataFrame([(1, "a"), (5, "c"), (None, "e")], SCHEMA)
    assert tuples(reconcile.missed_late_keys(source, landed, "id")) == [(2, "b"), (2, "b")]
    nothing = spark.createDataFrame([(None, "e")], SCHEMA)
    assert reconcile.missed_late_keys(source, nothing, "id").count() == 0


def test_reconcile_counts(spark):
    a = spark.createDataFrame([(1, "a"), (1, "a")], SCHEMA)
    out = reconcile.reconcile_counts(spark, {"t": (a, a.limit(1)), "u": (a.limit(0), a)})
    assert tuples(out) == [("t", 2, 1), ("u", 0, 2)]
    assert tuples(reconcile.value_shared_by_rows(out, "source_rows")) == []


def test_view_sees_later_changes(spark, scratch):
    path = f"{scratch}/src"
    spark.createDataFrame([(1, "a")], SCHEMA).write.parquet(path)
    view = models.publish_view(spark, "later_changes_view", f"SELECT * FROM parquet.`{path}`")
    assert view.count() == 1
    spark.createDataFrame([(2, "b")], SCHEMA).write.mode("append").parquet(path)
    assert spark.table("later_changes_view").count() == 2


def test_materialize_table_replaces(spark, scratch):
    store = CatalogStore(spark, unique_name("models_test"), location=scratch)
    df = spark.createDataFrame([(1, "a"), (None, "b"), (1, "a")], SCHEMA)
    models.materialize_table(store, "m", df)
    assert models.materialize_table(store, "m", df).count() == 3


def test_folder_store_never_replaces_a_table(spark, scratch):
    store = ParquetStore(spark, scratch)
    df = spark.createDataFrame([(1, "a")], SCHEMA)
    models.materialize_table(store, "m", df)
    with pytest.raises(ValueError):
        models.materialize_table(store, "m", df)
    assert store.read("m").count() == 1


def test_union_all_keeps_duplicates_and_types_the_null(spark):
    ids = spark.createDataFrame([(1,), (1,)], "id BIGINT")
    out = models.union_all(ids, models.null_row_like(ids))
    assert out.schema.simpleString() == "struct<id:bigint>"
    assert sorted(r.id for r in out.collect() if r.id is not None) == [1, 1]
    assert out.where(F.col("id").isNull()).count() == 1


def test_select_and_filter_models(spark):
    film = frame(spark, "film")
    assert tuples(models.select_source(film)) == tuples(film)
    assert [r.film_id for r in models.filter_model(film, "language_id", 1).collect()] == [1, 5]


def test_model_tests(spark):
    out = models.model_tests(frame(spark, "actor"), "m", ["actor_id"])
    assert tuples(out) == [("m", "actor_id", "not_null", 2, "fail"), ("m", "actor_id", "unique", 1, "fail")]


def test_rows_repeated_differently_on_each_side_are_drift(spark):
    from sluice.operators.reconcile import reconcile_rows
    source = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, None)], "id long, v string")
    landed = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, None)], "id long, v string")
    assert [tuple(r) for r in reconcile_rows(source, landed, "id").collect()] == [(1, "repeated", 3, 3)]


def test_every_row_is_pending_while_nothing_has_landed(spark, scratch):
    from sluice.plans.models import load_lag_report
    film = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "film_id BIGINT, title STRING")
    actor = film.withColumnRenamed("film_id", "actor_id")
    for name, rows in {"film": film, "raw_film": film.limit(0), "actor": actor, "raw_actor": actor.where("actor_id = 1")}.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    assert tuples(load_lag_report(spark, scratch)) == [("raw_actor", 1, 1, 0, 1), ("raw_film", None, 3, 0, 1)]
