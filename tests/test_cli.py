from sluice.__main__ import _jobs, main


def test_lists_every_catalogue_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "reports.configured_checks_report:" in out and "loads.hourly_ingest_and_validate:" in out
    assert len(_jobs()) == len(out.strip().splitlines())


def test_runs_a_job_into_a_new_folder(spark, sf001, scratch):
    assert main(["table_checks.languages_row_count", sf001, "--output", f"{scratch}/out"]) == 0
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect()] == [(8, 8, True)]


def test_checks_and_loads_from_a_yaml_spec(spark, sf001, scratch, tmp_path):
    from sluice.spec import FILM_JOB_YAML, SOURCE_CATALOGUE_YAML
    from sluice.plans.reports import configured_checks_report, source_checks_report, spec_checks_report
    from tests.fixtures import tuples
    assert tuples(spec_checks_report(spark, sf001, FILM_JOB_YAML)) == tuples(configured_checks_report(spark, sf001))
    assert tuples(spec_checks_report(spark, sf001, SOURCE_CATALOGUE_YAML,
                                     keys={"actor": "actor_id", "category": "category_id", "film": "film_id",
                                           "inventory": "inventory_id", "languages": "language_id"})) \
        == tuples(source_checks_report(spark, sf001))
    spec = tmp_path / "job.yaml"
    spec.write_text(FILM_JOB_YAML.replace("target_schema: landing", "target_schema: cli_landing_test"))
    assert main(["check", str(spec), sf001, "--output", f"{scratch}/report"]) == 0
    assert spark.read.parquet(f"{scratch}/report").count() == 7
    assert main(["load", str(spec), sf001, "--landing", f"{scratch}/landing", "--output", f"{scratch}/load"]) == 0
    assert spark.read.parquet(f"{scratch}/load").count() == 3 * 2 + 3 + 2 + 2
