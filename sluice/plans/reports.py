"""Check reports of the film catalogue: one row per table and check, with a severity.

Report columns: ``table_name, check_name, severity, observed, status``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.checks import reference_counts
from sluice.operators.suite import run_checks
from sluice.plans.context import table
from sluice.sources.catalogue import read_tables
from sluice.spec import Check, film_job, source_catalogue


def configured_checks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check the film job configures for actor, category and film, on the sources.

    All listed checks run (uniqueness, integrity, consistency, characteristics),
    each at severity error.
    """
    job = film_job()
    tables = read_tables(spark, base_dir, ["actor", "category", "film", "film_actor", "languages"])
    checks = [c for spec in job.tables for c in spec.configured_checks("error")]
    return run_checks(tables, checks)


def source_checks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The checks the source catalogue declares for all seven source tables."""
    specs = source_catalogue()
    tables = read_tables(spark, base_dir, [s.name for s in specs])
    checks = [c for spec in specs for c in spec.configured_checks("error")]
    return run_checks(tables, checks)


def monitor_source_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly monitor of each configured source table: row count and duplicated keys."""
    job = film_job()
    tables = read_tables(spark, base_dir, [s.name for s in job.tables])
    checks = [c for spec in job.tables for c in spec.monitor_checks()]
    return run_checks(tables, checks)


def monitor_film_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The film monitor: row count, exact duplicate titles, films without a category
    and actors cast twice in one film."""
    tables = read_tables(spark, base_dir, ["film", "film_category", "film_actor"])
    checks = [
        Check("film", "row_count", "row_count", severity="info"),
        Check("film", "duplicate_titles", "duplicates", ("title",), severity="warning"),
        Check("film", "missing_category", "missing_children", ("film_id",),
              related_table="film_category", related_columns=("film_id",), severity="error"),
        Check("film_actor", "repeated_cast", "duplicates", ("actor_id", "film_id"), severity="error"),
    ]
    return run_checks(tables, checks)


def landed_checks_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The configured actor and film checks run on the landed copies.

    Related tables (film_actor, languages) are read from the source.
    """
    job = film_job()
    tables = read_tables(spark, base_dir, ["raw_actor", "raw_film"])
    related = read_tables(spark, base_dir, ["film_actor", "languages"])
    checks = [c for name in ("actor", "film")
              for c in job.table(name).configured_checks("error", table=f"raw_{name}")]
    return run_checks(tables, checks, related)


# Every reference of the catalogue: (child table, child column, parent table, parent column).
CATALOGUE_REFERENCES = (
    ("film", "language_id", "languages", "language_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("inventory", "film_id", "film", "film_id"),
)

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE c.{cc} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE c.{cc} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {p} p WHERE p.{pc} = c.{cc})) AS orphan_rows FROM {c} c"
    for c, cc, p, pc in CATALOGUE_REFERENCES)


def referential_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphan and NULL references of every reference of the catalogue, one row each."""
    parts = []
    for child, column, parent, parent_column in CATALOGUE_REFERENCES:
        counts = reference_counts(table(spark, base_dir, child), table(spark, base_dir, parent),
                                  column, parent_column)
        parts.append(counts.select(F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
                                   F.lit(parent).alias("parent_table"), "child_rows", "null_rows",
                                   "orphan_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# --- the reports stated in SQL ------------------------------------------------------------


def check_sql(check: Check, name_of=lambda t: t) -> str:
    """SQL counting what ``check`` observes; ``name_of`` maps table names to SQL relations."""
    t = name_of(check.table)
    cols = ", ".join(check.columns)
    if check.kind == "row_count":
        return f"SELECT count(*) FROM {t}"
    if check.kind == "duplicates":
        return f"SELECT count(*) FROM (SELECT {cols} FROM {t} GROUP BY {cols} HAVING count(*) > 1) d"
    if check.kind == "unique":
        present = " AND ".join(f"{c} IS NOT NULL" for c in check.columns)
        return (f"SELECT count(*) FROM (SELECT {cols} FROM {t} WHERE {present} "
                f"GROUP BY {cols} HAVING count(*) > 1) d")
    if check.kind == "condition":
        return f"SELECT count(*) FROM {t} WHERE ({check.condition}) IS NOT TRUE"
    if check.kind == "not_in":
        parent = name_of(check.related_table)
        return (f"SELECT count(*) FROM {t} WHERE {check.columns[0]} NOT IN "
                f"(SELECT {check.related_columns[0]} FROM {parent})")
    if check.kind == "missing_children":
        child = name_of(check.related_table)
        return (f"SELECT count(*) FROM {t} p WHERE NOT EXISTS (SELECT 1 FROM {child} c "
                f"WHERE c.{check.related_columns[0]} = p.{check.columns[0]})")
    raise ValueError(f"no SQL for {check.kind}")


def report_sql(checks, name_of=lambda t: t, prefix: str = "") -> str:
    """The whole report as one SQL statement (UNION ALL of one row per check)."""
    rows = "\nUNION ALL ".join(
        f"SELECT '{c.table}' AS table_name, '{c.name}' AS check_name, '{c.severity}' AS severity, "
        f"({check_sql(c, name_of)}) AS observed" for c in checks)
    return (f"{prefix}SELECT table_name, check_name, severity, observed, "
            f"CASE WHEN observed = 0 OR severity = 'info' THEN 'pass' "
            f"WHEN severity = 'warning' THEN 'warn' ELSE 'fail' END AS status FROM ({rows}) r")


CONFIGURED_CHECKS_REPORT_SQL = report_sql([c for s in film_job().tables for c in s.configured_checks("error")])
SOURCE_CHECKS_REPORT_SQL = report_sql([c for s in source_catalogue() for c in s.configured_checks("error")])
MONITOR_SOURCE_QUALITY_SQL = report_sql([c for s in film_job().tables for c in s.monitor_checks()])
MONITOR_FILM_QUALITY_SQL = report_sql([
    Check("film", "row_count", "row_count", severity="info"),
    Check("film", "duplicate_titles", "duplicates", ("title",), severity="warning"),
    Check("film", "missing_category", "missing_children", ("film_id",),
          related_table="film_category", related_columns=("film_id",)),
    Check("film_actor", "repeated_cast", "duplicates", ("actor_id", "film_id")),
])
LANDED_CHECKS_REPORT_SQL = report_sql([c for n in ("actor", "film")
                                       for c in film_job().table(n).configured_checks("error", table=f"raw_{n}")])


# --- any spec ---------------------------------------------------------------------------------


def table_specs_from_yaml(text: str, keys: dict | None = None):
    """Table specs of a job spec or a source catalogue, whichever ``text`` holds."""
    import yaml

    from sluice.spec import JobSpec, catalogue_from_yaml
    document = yaml.safe_load(text) or {}
    if "sources" in document:
        return catalogue_from_yaml(text, keys or {})
    return [table for job in JobSpec.from_yaml(text) for table in job.tables]


def spec_checks_report(spark: SparkSession, base_dir: str, spec_yaml: str, severity: str = "error",
                       keys: dict | None = None) -> DataFrame:
    """Every check a YAML spec configures, run on the tables of ``base_dir``.

    ``spec_yaml`` is a job spec or a source catalogue; ``keys`` supplies the key
    of catalogue tables that declare none.
    """
    specs = table_specs_from_yaml(spec_yaml, keys)
    checks = [c for spec in specs for c in spec.configured_checks(severity)]
    names = {c.table for c in checks} | {c.related_table for c in checks if c.related_table}
    return run_checks(read_tables(spark, base_dir, sorted(names)), checks)
