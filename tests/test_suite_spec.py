import pytest

from sluice.functions.schema import SchemaMismatchError
from sluice.operators.suite import CheckFailed, ingest_and_validate, ingest_tables, raise_on_failure, run_checks
from sluice.sources.stores import CatalogStore
from sluice.session import unique_name
from sluice.spec import Check, JobSpec, TableSpec, catalogue_from_yaml, film_job, source_catalogue
from tests.fixtures import frame, tuples

JOB_YAML = """
demo:
    target_schema: landing
    table_name:
        actor:
            unique_key_id: [actor_id]
            strategy: ID_STRATEGY
            cross_chk_table: film_actor
            cross_chk_column: {}
            check_type: [uniqueness, integrity, characteristics]
            check_condition: "last_name IS NOT NULL or first_name IS NOT NULL"
        category:
            unique_key_id: [category_id]
            cross_chk_table: {}
            check_type: [consistency, characteristics]
            check_condition: "name IS NOT NULL"
"""


def test_spec_accepts_lists_scalars_and_empty_mappings():
    job = JobSpec.from_yaml(JOB_YAML)[0]
    actor = job.table("actor")
    assert actor.related_tables == ("film_actor",) and actor.related_columns == ()
    assert [c.name for c in actor.configured_checks()] == ["uniqueness", "integrity", "characteristics"]
    assert job.table("category").related_tables == ()
    assert job.strategy_of("actor") == "incremental"


def test_unknown_check_type_raises():
    with pytest.raises(ValueError):
        TableSpec.from_dict("t", {"unique_key_id": ["id"], "check_type": ["bogus"]})


def test_empty_condition_declares_no_row_check():
    specs = {s.name: s for s in source_catalogue()}
    assert [c.name for c in specs["inventory"].configured_checks()] == ["consistency"]
    assert [c.kind for c in specs["languages"].configured_checks()] == ["duplicates", "unique"]
    film_actor = specs["film_actor"].configured_checks()
    assert film_actor[0].related_table == "actor" and film_actor[0].columns == ("actor_id",)


def test_shipped_job_runs_every_listed_check():
    names = {(c.table, c.name) for s in film_job().tables for c in s.configured_checks()}
    assert names == {("actor", "uniqueness"), ("actor", "integrity"), ("actor", "characteristics"),
                     ("category", "consistency"), ("category", "characteristics"),
                     ("film", "integrity"), ("film", "characteristics")}


def test_report_counts_and_status(spark):
    job = JobSpec.from_yaml(JOB_YAML)[0]
    tables = {"actor": frame(spark, "actor"), "category": frame(spark, "category"),
              "film_actor": frame(spark, "film_actor")}
    checks = [c for s in job.tables for c in s.configured_checks()]
    checks += [Check("actor", "row_count", "row_count", severity="info"),
               Check("actor", "duplicates", "duplicates", ("actor_id",), severity="warning")]
    report = tuples(run_checks(tables, checks))
    assert report == [
        ("actor", "characteristics", "error", 1, "fail"),
        ("actor", "duplicates", "warning", 2, "warn"),
        ("actor", "integrity", "error", 0, "pass"),
        ("actor", "row_count", "info", 7, "pass"),
        ("actor", "uniqueness", "error", 2, "fail"),
        ("category", "characteristics", "error", 1, "fail"),
        ("category", "consistency", "error", 1, "fail"),
    ]
    with pytest.raises(CheckFailed):
        raise_on_failure(run_checks(tables, checks))


def test_job_load_audit_and_repeat(spark, scratch):
    job = JobSpec.from_yaml(JOB_YAML)[0]
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    store.append("raw_actor", frame(spark, "raw_actor"))
    sources = {"actor": frame(spark, "actor"), "category": frame(spark, "category")}
    audit = tuples(ingest_tables(spark, sources, store, job))
    assert audit == [("actor", "1", "3", 3), ("category", None, "2", 5)]
    again = tuples(ingest_tables(spark, sources, store, job, parallelism=2))
    assert again == [("actor", "3", "3", 0), ("category", "2", "2", 0)]


def test_job_schema_mismatch_writes_nothing(spark, scratch):
    job = JobSpec.from_yaml(JOB_YAML)[0]
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    store.append("raw_category", spark.createDataFrame([(1, 2)], "category_id BIGINT, name INT"))
    sources = {"actor": frame(spark, "actor"), "category": frame(spark, "category")}
    with pytest.raises(SchemaMismatchError):
        ingest_tables(spark, sources, store, job)
    assert not store.exists("raw_actor")


def test_ingest_and_validate_checks_landed_tables(spark, scratch):
    job = JobSpec.from_yaml(JOB_YAML)[0]
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    sources = {"actor": frame(spark, "actor"), "category": frame(spark, "category")}
    audit, report = ingest_and_validate(spark, sources, store, job, {"film_actor": frame(spark, "film_actor")})
    rows = {(r.table_name, r.check_name): r.observed for r in report.collect()}
    assert rows[("raw_actor", "row_count")] == 7
    assert rows[("raw_category", "consistency")] == 1
    assert len(rows) == 2 + 3 + 2 + 2


def test_catalogue_yaml_defaults_keys():
    specs = catalogue_from_yaml("sources:\n  - tables:\n    - name: t\n      check_type: [uniqueness]\n",
                                {"t": "k"})
    assert specs[0].configured_checks()[0].columns == ("k",)


def test_empty_source_table_raises(spark, scratch):
    from sluice.plans.table_checks import EmptyTableError, tables_not_empty
    frame(spark, "actor", []).write.parquet(f"{scratch}/actor.parquet")
    frame(spark, "category").write.parquet(f"{scratch}/category.parquet")
    frame(spark, "film").write.parquet(f"{scratch}/film.parquet")
    with pytest.raises(EmptyTableError, match="actor"):
        tables_not_empty(spark, scratch)
    assert tuples(tables_not_empty(spark, scratch, ("category", "film"))) == [("category", True), ("film", True)]


def test_full_refresh_strategy_replaces_the_table(spark, scratch):
    job = JobSpec.from_yaml("""
demo:
    table_name:
        category:
            unique_key_id: [category_id]
            strategy: full_refresh
            check_type: [consistency]
""")[0]
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    store.append("raw_category", frame(spark, "category", [(1, "old"), (1, "old")]))
    audit = tuples(ingest_tables(spark, {"category": frame(spark, "category")}, store, job))
    assert audit == [("category", "1", "2", 5)]
    assert tuples(store.read("raw_category")) == tuples(frame(spark, "category"))


def test_update_column_is_the_cursor():
    spec = TableSpec.from_dict("t", {"unique_key_id": ["id"], "update_column": ["changed_at"],
                                     "check_type": ["uniqueness"]})
    assert spec.cursor == "changed_at" and spec.key_column == "id"
    assert spec.monitor_checks()[1].columns == ("id",)
    assert TableSpec.from_dict("t", {"unique_key_id": ["id"]}).cursor == "id"


def test_recorded_report_and_failing_on_error(spark, scratch):
    job = JobSpec.from_yaml(JOB_YAML)[0]
    store = CatalogStore(spark, unique_name("landing_test"), location=scratch)
    sources = {"actor": frame(spark, "actor"), "category": frame(spark, "category")}
    related = {"film_actor": frame(spark, "film_actor")}
    _, report = ingest_and_validate(spark, sources, store, job, related, record=True)
    assert report.count() == 9 and store.read("_check_results").count() == 9
    with pytest.raises(CheckFailed):
        ingest_and_validate(spark, sources, store, job, related, fail_on_error=True)


def test_job_settings_hold_on_every_run(spark, scratch):
    from sluice.operators.suite import ingest_tables
    from sluice.session import unique_name
    from sluice.sources.stores import CatalogStore
    from sluice.spec import JobSpec, TableSpec
    source = {"t": spark.createDataFrame([(1, 2000), (2, 2001)], "id long, year int")}
    cast = TableSpec.from_dict("t", {"primary_key": "id", "changing_column_datatype": {"year": "bigint"}})
    for strategy, added in (("incremental", 0), ("full_refresh", 2)):
        store = CatalogStore(spark, unique_name("job"), location=f"{scratch}/{strategy}")
        job = JobSpec(name="j", tables=(cast,), extract_strategy=strategy)
        ingest_tables(spark, source, store, job)
        again = ingest_tables(spark, source, store, job).first()
        assert again.rows_loaded == added and store.read(job.landing_name("t")).count() == 2
        assert dict(store.read(job.landing_name("t")).dtypes)["year"] == "bigint"


def test_checks_against_several_tables_have_their_own_names():
    from sluice.spec import TableSpec
    spec = TableSpec.from_dict("t", {"primary_key": "id", "check_type": ["integrity"], "cross_chk_table": ["a", "b"]})
    assert [c.name for c in spec.configured_checks()] == ["integrity_a", "integrity_b"]


def test_composite_references_need_a_null_rule(spark):
    tables = {n: frame(spark, n) for n in ("film_actor", "film_category")}
    check = Check("film_actor", "pairs", "not_in", ("film_id", "actor_id"), related_table="film_category",
                  related_columns=("film_id", "category_id"))
    with pytest.raises(ValueError):
        run_checks(tables, [check])
    ignoring = Check("film_actor", "pairs", "not_in", ("film_id", "actor_id"), related_table="film_category",
                     related_columns=("film_id", "category_id"), nulls="ignore")
    assert [r.observed for r in run_checks(tables, [ignoring]).collect()] == [4]
