"""Declarative job and table specs, and the checks they configure.

A job spec names the tables to load and check. Its keys follow the YAML layout
that hourly loaders of this kind commonly use::

    <job name>:
        extract_strategy: incremental | full_refresh
        schedule: "<cron>"
        target_schema: <landing namespace>
        source_schema: <source namespace>
        table_name:
            <table>:
                primary_key: <column>
                unique_key_id: [<column>, ...]      # first one is the key
                update_column: [<column>]           # load cursor; the key when absent
                strategy: ID_STRATEGY | full_refresh
                changing_column_datatype: {<column>: <type>}
                too_long_size_column: {<column>: <max characters>}
                columns: [<column>, ...]            # columns the key checks use
                cross_chk_table: [<table>] | <table> | {}
                cross_chk_column: [<column>] | <column> | {}
                check_type: [uniqueness, integrity, consistency, characteristics]
                check_condition: "<Spark SQL predicate describing a valid row>"

Every listed check runs. ``integrity`` compares the table's cross-check column
(or, without one, its key) with the same column of the related table, as
``<table>.<column> NOT IN (SELECT <column> FROM <related>)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import yaml

SEVERITIES = ("info", "warning", "error")
CHECK_TYPES = ("uniqueness", "integrity", "consistency", "characteristics")


@dataclass(frozen=True)
class Check:
    """One check of one table, as a row of the report.

    ``kind`` is one of ``row_count``, ``duplicates`` (NULL keys form a group),
    ``unique`` (NULL keys ignored), ``condition`` (rows where ``condition`` is not
    true; with ``allow_null`` only rows where it is false), ``not_null``,
    ``any_present``, ``max_length``, ``not_in`` and ``missing_children``.
    """

    table: str
    name: str
    kind: str
    columns: tuple[str, ...] = ()
    condition: str | None = None
    related_table: str | None = None
    related_columns: tuple[str, ...] = ()
    severity: str = "error"
    nulls: str = "sql"
    limit: int | None = None
    allow_null: bool = False

    def __post_init__(self):
        if self.severity not in SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r}")


def _as_list(value) -> list:
    """A YAML value that may be a list, a scalar, an empty mapping or missing."""
    if value is None or value == {} or value == [] or value == "":
        return []
    if isinstance(value, (list, tuple)):
        return [v for v in value if v not in (None, "", {})]
    return [value]


def _as_text(value) -> str | None:
    if value is None or value == {} or value == "":
        return None
    return str(value)


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: tuple[str, ...] = ()
    columns: tuple[str, ...] = ()
    check_types: tuple[str, ...] = ()
    check_condition: str | None = None
    related_tables: tuple[str, ...] = ()
    related_columns: tuple[str, ...] = ()
    strategy: str = ""
    casts: dict = field(default_factory=dict)
    max_lengths: dict = field(default_factory=dict)
    update_columns: tuple[str, ...] = ()

    @property
    def cursor(self) -> str:
        """The load cursor: the first update column if one is declared, else the first key column.

        Any orderable column works (ids, dates, timestamps); rows arriving with a
        cursor value at or below the watermark are not copied by a later load.
        """
        if self.update_columns:
            return self.update_columns[0]
        if not self.key:
            raise ValueError(f"table {self.name} declares no key")
        return self.key[0]

    @property
    def key_column(self) -> str:
        """The column whose duplicates the monitor reports: the first key column."""
        if not self.key:
            raise ValueError(f"table {self.name} declares no key")
        return self.key[0]

    @classmethod
    def from_dict(cls, name: str, spec: dict, default_key: str | None = None) -> TableSpec:
        spec = spec or {}
        key = _as_list(spec.get("unique_key_id")) or _as_list(spec.get("primary_key"))
        if not key and default_key:
            key = [default_key]
        check_types = _as_list(spec.get("check_type"))
        unknown = [c for c in check_types if c not in CHECK_TYPES]
        if unknown:
            raise ValueError(f"table {name}: unknown check types {unknown}")
        return cls(
            name=name,
            key=tuple(key),
            columns=tuple(_as_list(spec.get("columns")) or key),
            check_types=tuple(check_types),
            check_condition=_as_text(spec.get("check_condition")),
            related_tables=tuple(_as_list(spec.get("cross_chk_table"))),
            related_columns=tuple(_as_list(spec.get("cross_chk_column"))),
            strategy=str(spec.get("strategy") or ""),
            casts=dict(spec.get("changing_column_datatype") or {}),
            max_lengths=dict(spec.get("too_long_size_column") or {}),
            update_columns=tuple(_as_list(spec.get("update_column"))),
        )

    def configured_checks(self, severity: str = "error", table: str | None = None) -> list[Check]:
        """The checks this table lists, in the order listed.

        ``table`` renames the checked table (for example to its landing copy);
        related tables keep their names.
        """
        table = table or self.name
        checks = []
        for kind in self.check_types:
            if kind == "uniqueness":
                checks.append(Check(table, "uniqueness", "duplicates", self.columns, severity=severity))
            elif kind == "consistency":
                checks.append(Check(table, "consistency", "unique", self.columns, severity=severity))
            elif kind == "integrity":
                if not self.related_tables:
                    raise ValueError(f"table {self.name}: integrity needs cross_chk_table")
                columns = self.related_columns or self.columns
                for related in self.related_tables:
                    name = "integrity" if len(self.related_tables) == 1 else f"integrity_{related}"
                    checks.append(Check(table, name, "not_in", tuple(columns),
                                        related_table=related, related_columns=tuple(columns),
                                        severity=severity))
            elif kind == "characteristics":
                if self.check_condition:
                    checks.append(Check(table, "characteristics", "condition",
                                        condition=self.check_condition, severity=severity))
        for column, limit in self.max_lengths.items():
            checks.append(Check(table, f"max_length:{column}", "max_length", (column,),
                                limit=int(limit), severity=severity))
        return checks

    def monitor_checks(self, table: str | None = None) -> list[Check]:
        """The hourly monitor: row count (info) and duplicated key values (warning)."""
        table = table or self.name
        return [Check(table, "row_count", "row_count", severity="info"),
                Check(table, "duplicates", "duplicates", (self.key_column,), severity="warning")]


@dataclass(frozen=True)
class JobSpec:
    name: str
    tables: tuple[TableSpec, ...]
    target_schema: str = "landing"
    source_schema: str | None = None
    schedule: str | None = None
    extract_strategy: str = "incremental"

    def table(self, name: str) -> TableSpec:
        for spec in self.tables:
            if spec.name == name:
                return spec
        raise KeyError(name)

    def landing_name(self, table: str) -> str:
        return f"raw_{table}"

    def strategy_of(self, table: str) -> str:
        """``incremental`` or ``full_refresh``; a table's ID_STRATEGY wins over the job default."""
        spec = self.table(table)
        if spec.strategy == "full_refresh":
            return "full_refresh"
        if spec.strategy == "ID_STRATEGY":
            return "incremental"
        return self.extract_strategy

    @classmethod
    def from_dict(cls, name: str, spec: dict) -> JobSpec:
        tables = tuple(TableSpec.from_dict(t, s) for t, s in (spec.get("table_name") or {}).items())
        return cls(name=name, tables=tables,
                   target_schema=str(spec.get("target_schema") or "landing"),
                   source_schema=_as_text(spec.get("source_schema")),
                   schedule=_as_text(spec.get("schedule")),
                   extract_strategy=str(spec.get("extract_strategy") or "incremental"))

    @classmethod
    def from_yaml(cls, text: str) -> list[JobSpec]:
        """Every job of every YAML document in ``text``."""
        jobs = []
        for document in yaml.safe_load_all(text):
            for name, spec in (document or {}).items():
                jobs.append(cls.from_dict(name, spec))
        return jobs


def catalogue_from_yaml(text: str, keys: dict[str, str]) -> list[TableSpec]:
    """Table specs of a source catalogue (``sources: - tables: [...]``).

    Catalogue entries declare no key, so ``keys`` supplies one per table.
    """
    document = yaml.safe_load(text)
    specs = []
    for source in document.get("sources", []):
        for entry in source.get("tables", []):
            entry = dict(entry)
            name = entry.pop("name")
            if "check_type" in entry:
                specs.append(TableSpec.from_dict(name, entry, default_key=keys.get(name)))
    return specs


# The hourly film catalogue job: which tables load, on which key, and the checks
# each one configures. The check types and conditions are the job's settings.
FILM_JOB_YAML = """
film_catalogue:
    extract_strategy: full_refresh
    schedule: "0 0-23 * * 1-7"
    target_schema: landing
    source_schema: film_source
    table_name:
        actor:
            primary_key: actor_id
            unique_key_id: [actor_id]
            update_column: [actor_id]
            strategy: ID_STRATEGY
            changing_column_datatype: {}
            too_long_size_column: {}
            columns: [actor_id]
            cross_chk_table: [film_actor]
            cross_chk_column: {}
            check_type: [uniqueness, integrity, characteristics]
            check_condition: "last_name IS NOT NULL or first_name IS NOT NULL"
        category:
            primary_key: category_id
            unique_key_id: [category_id]
            update_column: [category_id]
            strategy: ID_STRATEGY
            changing_column_datatype: {}
            too_long_size_column: {}
            columns: [category_id]
            cross_chk_table: {}
            cross_chk_column: {}
            check_type: [consistency, characteristics]
            check_condition: "name IS NOT NULL"
        film:
            primary_key: film_id
            unique_key_id: [film_id]
            update_column: [film_id]
            strategy: ID_STRATEGY
            changing_column_datatype: {}
            too_long_size_column: {}
            columns: [film_id]
            cross_chk_table: [languages]
            cross_chk_column: [language_id]
            check_type: [integrity, characteristics]
            check_condition: "release_year > 1900 and release_year <= 2024"
"""

# The checks the source catalogue declares for its seven tables. An empty
# condition declares no row check.
SOURCE_CATALOGUE_YAML = """
sources:
  - name: film_source
    tables:
      - name: actor
        cross_chk_table: [film_actor]
        cross_chk_column: {}
        check_type: [uniqueness, integrity, characteristics]
        check_condition: "last_name IS NOT NULL or first_name IS NOT NULL"
      - name: category
        cross_chk_table: {}
        cross_chk_column: {}
        check_type: [consistency, characteristics]
        check_condition: "name IS NOT NULL"
      - name: film
        cross_chk_table: [languages]
        cross_chk_column: [language_id]
        check_type: [integrity, characteristics]
        check_condition: "release_year > 1900 and release_year <= 2024"
      - name: film_actor
        cross_chk_table: actor
        cross_chk_column: actor_id
        check_type: [integrity, characteristics]
        check_condition: "actor_id IS NOT NULL"
      - name: film_category
        cross_chk_table: {}
        cross_chk_column: {}
        check_type: [characteristics]
        check_condition: "category_id IS NOT NULL"
      - name: inventory
        cross_chk_table: {}
        cross_chk_column: {}
        check_type: [consistency, characteristics]
        check_condition: {}
      - name: languages
        cross_chk_table: {}
        cross_chk_column: {}
        check_type: [uniqueness, consistency]
        check_condition: {}
"""

# Key of each catalogue table; the link tables have none.
CATALOGUE_KEYS = {
    "actor": "actor_id",
    "category": "category_id",
    "film": "film_id",
    "inventory": "inventory_id",
    "languages": "language_id",
}


def film_job() -> JobSpec:
    """The hourly film catalogue job: actor, category and film."""
    return JobSpec.from_yaml(FILM_JOB_YAML)[0]


def source_catalogue() -> list[TableSpec]:
    """Check specs of all seven catalogue tables."""
    return catalogue_from_yaml(SOURCE_CATALOGUE_YAML, CATALOGUE_KEYS)
