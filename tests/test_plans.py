"""The physical plans are the ones wanted at scale."""

import contextlib
import io
import re

import pytest

from sluice.operators import checks, reconcile
from sluice.plans import loads, models, reports, table_checks


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_watermark_is_pushed_into_the_scan(spark, sf001):
    text = plan(loads.new_films(spark, sf001))
    assert "GreaterThan(film_id," in text


def test_row_check_reads_only_its_columns(spark, sf001):
    text = plan(table_checks.films_with_valid_year(spark, sf001))
    assert "ReadSchema: struct<film_id:bigint,release_year:int>" in text


JOBS = [
    reports.configured_checks_report, reports.source_checks_report, reports.monitor_film_quality,
    reports.referential_integrity_report, models.film_row_drift, models.actor_reconcile_join,
    table_checks.films_with_unknown_language, table_checks.inventory_with_unknown_film,
    table_checks.film_title_duplicates_ignoring_case, table_checks.null_counts_by_column,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_nested_loop_join(spark, sf001, job):
    text = plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in text


def test_not_in_never_needs_a_broadcast(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(table_checks.films_with_unknown_language(spark, sf001))
        assert "SortMergeJoin" in text and "LeftSemi" in text
        assert "Broadcast" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_reference_check_shuffles_only_rows_with_unmatched_keys(spark, monkeypatch):
    films = spark.range(20_000).selectExpr("id", "CASE WHEN id % 100 = 0 THEN 40 + id % 7 ELSE 1 END AS language_id")
    languages = spark.createDataFrame([(1,), (41,)], "language_id long")
    wanted = sorted(i for i in range(0, 20_000, 100) if i % 7 != 1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for few, shuffled in ((1000, len(wanted)), (3, 20_000)):
            monkeypatch.setattr(checks, "_FEW_KEYS", few)
            found = checks.check_foreign_key(films, languages, "language_id", nulls="ignore")
            assert sorted(r.id for r in found.collect()) == wanted
            rows = found._jdf.queryExecution().executedPlan()
            while "Exchange" not in rows.nodeName():
                rows = rows.children().head()
            assert rows.metrics().apply("shuffleRecordsWritten").value() == shuffled
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_reconcile_join_counts_the_source_before_joining(spark, sf001):
    text = plan(models.actor_reconcile_join(spark, sf001))
    assert "Generate" in text and "HashAggregate" in text


def test_report_row_checks_share_one_scan(spark):
    df = spark.range(10).selectExpr("id", "id % 3 AS a")
    from sluice.operators.suite import run_checks
    from sluice.spec import Check
    report = run_checks({"t": df}, [Check("t", "a", "condition", condition="a > 0"),
                                    Check("t", "b", "not_null", ("a",)),
                                    Check("t", "rows", "row_count", severity="info")])
    assert len(re.findall(r"^\(\d+\) Range", plan(report), re.M)) == 1


def test_find_duplicates_aggregates_partially(spark, sf001):
    text = plan(checks.find_duplicates(spark.read.parquet(f"{sf001}/inventory.parquet"), "film_id"))
    assert text.count("HashAggregate") >= 2


def test_missed_late_keys_compares_keys_first(spark, sf001):
    film = spark.read.parquet(f"{sf001}/film.parquet")
    raw = spark.read.parquet(f"{sf001}/raw_film.parquet")
    text = plan(reconcile.missed_late_keys(film, raw, "film_id"))
    assert "LeftSemi" in text and "LeftAnti" not in text


def test_reference_check_shuffles_keys_not_rows(spark, sf001):
    text = plan(table_checks.inventory_with_unknown_film(spark, sf001))
    assert "LeftSemi" in text and "LeftOuter" in text and "LeftAnti" not in text
    # Every exchange moves a single key column.
    for line in text.splitlines():
        if line.startswith("Arguments: hashpartitioning("):
            assert line.count("#") == 1


def _catalogue_jobs():
    from sluice.__main__ import _jobs
    return sorted(_jobs().items())


@pytest.mark.parametrize("name, job", _catalogue_jobs(), ids=[n for n, _ in _catalogue_jobs()])
def test_every_job_stays_in_the_jvm_without_pairing_rows(spark, sf001, name, job):
    text = plan(job(spark, sf001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert operator not in text, f"{name} plans {operator}"
