"""Repairs of landed tables: drifted ranges, upserts, and clean copies."""

import random
from collections import Counter, defaultdict

import pytest

from sluice.operators.cleaning import CleaningRule, clean_tables
from sluice.operators.drift import drifted_ranges, repair_drift
from sluice.operators.ingest import incremental_load
from sluice.operators.upsert import upsert
from sluice.session import unique_name
from sluice.sources.stores import CatalogStore

SCHEMA = "id BIGINT, a STRING, b STRING, changed INT"


@pytest.fixture()
def store(spark, scratch):
    return CatalogStore(spark, unique_name("repairs"), location=scratch)


def _rows(df):
    return Counter(map(tuple, df.collect()))


def test_drift_equals_comparing_all_rows_and_is_repaired_once(spark, store):
    source = [(i, "a", None, 1) for i in range(-25, 95)] + [(None, "n", "n", 1)] * 2 + [(7, "a", None, 1)]
    landed = [r for r in source if r[0] not in (13, 90, 91, 92, 93, 94)]
    landed[landed.index((-25, "a", None, 1))] = (-25, None, "a", 1)  # the same values in other places
    landed += [(40, "a", None, 1), (55, "deleted", None, 1)]
    landed.remove((None, "n", "n", 1))
    store.append("t", spark.createDataFrame(landed, SCHEMA))
    df = spark.createDataFrame(source, SCHEMA)

    expected = {}
    sides = [defaultdict(Counter), defaultdict(Counter)]
    for side, rows in zip(sides, (source, landed)):
        for r in rows:
            if r[0] is None or r[0] <= 89:
                side[None if r[0] is None else r[0] // 10 * 10][r] += 1
    for start in set(sides[0]) | set(sides[1]):
        s, t = sides[0][start], sides[1][start]
        if s != t:
            expected[start] = (s.total(), t.total(), (s - t).total(), (t - s).total())
    found = {r.range_start: tuple(r)[1:] for r in repair_drift(df, store, "t", "id", width=10).collect()}
    assert found == expected and len(expected) == 5
    assert repair_drift(df, store, "t", "id", width=10).count() == 0
    incremental_load(df, store, "t", "id")
    assert _rows(store.read("t")) == Counter(source)


def test_one_changed_row_among_many_is_found(spark):
    many = spark.range(200_000).selectExpr("id", "cast(id % 7 AS STRING) AS a")
    changed = many.selectExpr("id", "CASE WHEN id = 123456 THEN NULL ELSE a END AS a")
    assert [tuple(r) for r in drifted_ranges(many, changed, "id").collect()] == [(123000, 1000, 1000, 1, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_upsert_leaves_the_latest_row_of_each_key(spark, store, seed):
    rng = random.Random(seed)

    def some(count):
        return [(rng.choice([None, *range(9)]), rng.choice("xy"), rng.choice([None, "p", "q"]), rng.randrange(3)) for _ in range(count)]

    landed, source = some(15), some(25)
    store.append("t", spark.createDataFrame(landed, SCHEMA))
    latest = {}
    for key in {r[:2] for r in landed + source if r[0] is not None}:
        rows = [r for r in landed + source if r[:2] == key]
        last = max(r[3] for r in rows)
        latest[key] = (*key, max((r[2] for r in rows if r[3] == last and r[2]), default=None), last)
    before = {r[:2] for r in landed if r[0] is not None}
    kept = [r for r in landed if r[0] is None]
    df = spark.createDataFrame(source + source[:4], SCHEMA)
    expected = (len(landed), len(set(latest) - before), sum(latest[k] not in landed for k in before), len(latest) + len(kept))
    assert upsert(df, store, "t", ["id", "a"], "changed") == expected
    assert _rows(store.read("t")) == Counter([*latest.values(), *kept])
    assert upsert(df, store, "t", ["id", "a"], "changed") == (expected[3], 0, 0, expected[3])
    assert upsert(df.limit(0), store, "new", ["id", "a"], "changed") == (0, 0, 0, 0) and store.read("new").count() == 0


def test_clean_tables_remove_rows_for_the_first_reason(spark, store):
    parents = spark.createDataFrame([(1, "ok", 1), (1, "old", 0), (2, None, 1), (None, "ok", 1), (3, "ok", 1), (3, "ok", 1)],
                                    "p BIGINT, name STRING, changed INT")
    children = spark.createDataFrame([(1, 1, 1), (1, 2, 1), (2, 3, 1), (3, None, 1), (4, 9, 1), (5, 3, 1)], "c BIGINT, p BIGINT, changed INT")
    tables = {"parent": parents, "child": children}
    rules = {"parent": CleaningRule(("p",), "name IS NOT NULL"),
             "child": CleaningRule(("c",), "c < 5", {"p": "parent"})}
    report = clean_tables(tables, rules, store, "changed")
    # Child 1 takes the greater parent of its two rows, which was removed.
    assert sorted(map(tuple, report.collect())) == [("child", 6, 0, 1, 1, 2, 2), ("parent", 6, 1, 2, 1, 0, 2)]
    assert _rows(store.read("child")) == Counter([(2, 3, 1), (3, None, 1)])
    again = clean_tables({n: store.read(n) for n in tables}, rules, store, "changed")
    assert all(r.rows_in == r.rows_out for r in again.collect())
