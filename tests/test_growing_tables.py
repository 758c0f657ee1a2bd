"""Loads in key ranges, running counts of keys, and daily volumes."""

import collections
import datetime as dt
import random

import pytest

from sluice.operators.ingest import LoadLog
from sluice.operators.key_counts import count_landed_keys, duplicated_keys, load_and_track_duplicates
from sluice.operators.range_loads import key_ranges, load_in_ranges
from sluice.operators.volume import daily_counts, volume_anomalies
from sluice.sources.stores import ParquetStore, range_predicates


def _rows(spark, ids):
    return spark.createDataFrame([(i, f"row {n}") for n, i in enumerate(ids)], "id BIGINT, name STRING")


class StandInDatabase:
    """A source that answers like a database and keeps the conditions it was asked for."""

    def __init__(self, spark, ids):
        self.rows, self.asked = _rows(spark, ids), []

    def bounds(self, name, column):
        return tuple(self.rows.selectExpr(f"min({column})", f"max({column})").first())

    def read_ranges(self, name, column, ranges, without_key=False):
        predicates = range_predicates(column, ranges, without_key)
        self.asked.append(predicates)
        return self.rows.where(" OR ".join(f"({p})" for p in predicates).replace('"', "`"))


def _landed(store, table="t"):
    return sorted((r.id for r in store.read(table).select("id").collect()), key=str)


def test_ranges_join_without_gaps():
    for above, upto in ((0, 100), (-7, 3), (5, 8), (2**62, 2**63 - 1)):
        spans = list(key_ranges(above, upto, 8).values())
        assert spans[0][0] == above and spans[-1][1] == upto and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert key_ranges(5, 5, 8) == {} and list(key_ranges(0, 2, 8)) == [4, 8]


def test_a_database_is_asked_only_for_new_rows_in_ranges(spark, scratch):
    store = ParquetStore(spark, scratch)
    log = LoadLog(store)
    source = StandInDatabase(spark, [10, 10, 11, 18, None])
    assert load_in_ranges(source, "t", store, "t", "id", log, 3) == [("t", 0, None, None, 1), ("t", 1, 9, 12, 3), ("t", 3, 15, 18, 1)]
    assert source.asked == [['"id" > 9 AND "id" <= 12', '"id" > 12 AND "id" <= 15', '"id" > 15 AND "id" <= 18', '"id" IS NULL']]
    assert load_in_ranges(source, "t", store, "t", "id", log, 3) == [] and len(source.asked) == 1
    later = StandInDatabase(spark, [10, 10, 11, 12, 18, 20, None, None])
    assert load_in_ranges(later, "t", store, "t", "id", log, 2) == [("t", 2, 19, 20, 1)]
    assert _landed(store) == [10, 10, 11, 18, 20, None]


def test_a_failed_range_leaves_no_gap(spark, scratch):
    store = ParquetStore(spark, scratch)
    log = LoadLog(store)
    store.append("t", _rows(spark, [1]))
    log.start("t", "1")
    store.append("t", _rows(spark, [9]))  # a database committed the last range only
    source = StandInDatabase(spark, [1, 3, 5, 9])
    assert load_in_ranges(source, "t", store, "t", "id", log) == [] and _landed(store) == [1, 3, 5, 9]
    empty = StandInDatabase(spark, [])
    assert load_in_ranges(empty, "new", store, "new", "id", log) == [] and _landed(store, "new") == []


@pytest.mark.parametrize("seed", [1, 2])
def test_running_key_counts_equal_a_full_count(spark, scratch, seed):
    rng = random.Random(seed)
    from sluice.session import unique_name
    from sluice.sources.stores import CatalogStore
    store = CatalogStore(spark, unique_name("key_counts"), location=scratch)
    log, source = LoadLog(store), [None, None]
    for step in range(4):
        before = collections.Counter(_landed(store) if store.exists("t") else [])
        found = load_and_track_duplicates(_rows(spark, source), store, "t", "id", log).collect()
        after = collections.Counter(_landed(store))
        assert {(r.row_key, r.rows_before, r.rows_after) for r in found} == {(k, before[k], n) for k, n in after.items() if n > 1}
        source += [rng.randrange(10 * step, 10 * step + 10) for _ in range(12)]
    # A run that landed rows but did not count them is made up for.
    store.append("t", _rows(spark, [500, 500]))
    last = count_landed_keys(store, "t", "id")
    assert [tuple(r) for r in duplicated_keys(store, "t", above=last).collect()] == [(500, 2)]
    assert count_landed_keys(store, "t", "id") == 500 and duplicated_keys(store, "t", above=499).count() == 1


def test_daily_anomalies_equal_plain_arithmetic(spark):
    rng, day0 = random.Random(4), dt.datetime(2026, 2, 20, 23, 59)
    counts = [rng.choice([0, 1, 2, 3]) for _ in range(40)]
    counts[0], counts[20], counts[30], counts[-1] = 1, 40, 9, 30
    days = [day0 + dt.timedelta(days=d) for d, n in enumerate(counts) for _ in range(n)]
    tables = {"a": spark.createDataFrame([(d,) for d in [*days, None]], "changed TIMESTAMP_NTZ"),
              "quiet": spark.createDataFrame([(day0 + dt.timedelta(days=d),) for d in (*range(14), *[14] * 2)], "changed TIMESTAMP_NTZ"),
              "even": spark.createDataFrame([(day0 + dt.timedelta(days=d),) for d in range(20)], "changed TIMESTAMP_NTZ")}
    expected = []
    for d in range(14, len(counts)):
        s, q = sum(counts[d - 14:d]), sum(n * n for n in counts[d - 14:d])
        if (14 * counts[d] - s) ** 2 > 9 * (14 * q - s * s):
            expected.append(("a", (day0 + dt.timedelta(days=d)).date(), counts[d], s / 14))
    expected.append(("quiet", (day0 + dt.timedelta(days=14)).date(), 2, 1.0))
    found = volume_anomalies(daily_counts(tables, "changed")).collect()
    assert sorted(map(tuple, found)) == expected and len(expected) > 2


def test_a_job_spec_loads_from_a_database_and_checks_what_landed(spark, scratch):
    from sluice.plans.loads import run_spec
    from sluice.session import unique_name

    class Films(StandInDatabase):
        def read(self, name):
            return self.rows

    spec = f"""
    films:
        target_schema: {unique_name("from_database")}
        table_name:
            t:
                unique_key_id: [id]
                cross_chk_table: [t]
                check_type: [uniqueness, integrity]
    """
    for source, loaded in ((Films(spark, [1, 2, 2]), 3), (Films(spark, [1, 2, 2, 30]), 1)):
        audit, report = run_spec(spark, source, spec, scratch)
        assert sum(r.rows_loaded for r in audit.collect()) == loaded
        assert {r.check_name: r.observed for r in report.where("severity = 'error'").collect()} == {"uniqueness": 1, "integrity": 0}
