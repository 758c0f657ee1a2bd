"""Run a catalogue job from the command line.

    python -m sluice list
    python -m sluice reports.configured_checks_report /data/catalogue
    python -m sluice loads.hourly_ingest_and_validate /data/catalogue --output /shared/reports/run-42
    python -m sluice check my_checks.yaml /data/catalogue
    python -m sluice load my_job.yaml /data/catalogue --landing /shared/landing
    python -m sluice load my_job.yaml jdbc:postgresql://host/films --landing /shared/landing

A job is ``<module>.<function>`` of ``sluice.plans``. ``check`` runs every check
a YAML job spec or source catalogue configures; ``load`` runs a YAML job spec's
loads into the landing folder and checks the landed tables. A database is named by its JDBC address; its user and
password come from the environment variables SLUICE_DB_USER and SLUICE_DB_PASSWORD. The result is
shown, or written as Parquet to a new ``--output`` folder. Spark settings come
from the usual places (``spark-submit`` options, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
import sys

PLAN_MODULES = ("reports", "table_checks", "models", "loads", "guarded_loads", "repairs", "warehouse")


def _jobs() -> dict:
    jobs = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"sluice.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            runnable = ([p.name for p in params[:2]] == ["spark", "base_dir"]
                        and all(p.default is not inspect.Parameter.empty for p in params[2:]))
            if fn.__module__ == module.__name__ and not name.startswith("_") and runnable:
                jobs[f"{module_name}.{name}"] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> of sluice.plans, or 'list', 'check', 'load'")
    parser.add_argument("base_dir", nargs="?", help="folder holding one Parquet file or folder per table")
    parser.add_argument("tables", nargs="?", help="for 'check' and 'load': the tables' folder; for 'load' also a JDBC address")
    parser.add_argument("--landing", help="for 'load': the folder of the landing namespace")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    jobs = _jobs()
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from sluice.session import build_session
    if args.job in ("check", "load"):
        if not args.base_dir or not args.tables or (args.job == "load" and not args.landing):
            parser.error(f"usage: {args.job} SPEC.yaml TABLES_DIR" + (" --landing DIR" if args.job == "load" else ""))
        with open(args.base_dir, encoding="utf-8") as handle:
            spec_yaml = handle.read()
        spark = build_session(app_name=f"sluice {args.job}")
        if args.job == "check":
            from sluice.plans.reports import spec_checks_report
            result = spec_checks_report(spark, args.tables, spec_yaml)
        else:
            from sluice.plans.loads import run_spec
            source = args.tables
            if source.startswith("jdbc:"):
                from sluice.sources.stores import JdbcStore
                from sluice.spec import JobSpec
                login = {name: os.environ[variable] for name, variable in (("user", "SLUICE_DB_USER"), ("password", "SLUICE_DB_PASSWORD"))
                         if variable in os.environ}
                source = JdbcStore(spark, source, login, schema=JobSpec.from_yaml(spec_yaml)[0].source_schema)
            audit, result = run_spec(spark, source, spec_yaml, args.landing)
            audit.show(truncate=False)
    elif args.job not in jobs or not args.base_dir:
        parser.error(f"unknown job {args.job!r} or missing base_dir; try 'list'")
    else:
        spark = build_session(app_name=f"sluice {args.job}")
        result = jobs[args.job](spark, args.base_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
