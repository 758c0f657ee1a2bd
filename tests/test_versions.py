import random

import pytest

from sluice.operators.history import take_in_versions
from sluice.operators.latest import latest_rows
from sluice.session import unique_name
from sluice.sources.stores import CatalogStore

SCHEMA = "id BIGINT, name STRING, n INT, changed INT"


def _rows(rng, count):
    return [(rng.choice([None, *range(8)]), rng.choice([None, "a", "B", "é"]), rng.choice([None, 1, 2]), rng.randrange(5)) for _ in range(count)]


def test_latest_rows_take_each_column_from_the_latest_versions(spark):
    rows = _rows(random.Random(2), 150)
    expected = []
    for key in range(8):
        latest = max(r[3] for r in rows if r[0] == key)
        tied = [r for r in rows if r[0] == key and r[3] == latest]
        expected.append((key, *[max((r[i] for r in tied if r[i] is not None), default=None) for i in (1, 2)], latest))
    found = latest_rows(spark.createDataFrame(rows + rows[:40], SCHEMA), "id", "changed")
    assert found.columns == ["id", "name", "n", "changed"] and sorted(map(tuple, found.collect())) == expected


def _history(landed, *sources):
    """Every version with the next later time of its key, from plain loops."""
    versions = {r for rows in (landed, *sources) for r in rows if r[0] is not None}
    return sorted(((*v, min((o[3] for o in versions if o[0] == v[0] and o[3] > v[3]), default=None), v in sources[-1])
                   for v in versions), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_history_places_late_versions_and_repeats_change_nothing(spark, scratch, seed):
    rng = random.Random(seed)
    landed, first, second = (_rows(rng, n) for n in (20, 40, 50))
    store = CatalogStore(spark, unique_name("history"), location=scratch)

    def take_in(rows, **options):
        return take_in_versions(spark.createDataFrame(rows, SCHEMA), store, "t", "id", "changed", **options)

    def found():
        return sorted(map(tuple, store.read("t").collect()), key=str)

    take_in(landed, current=False)
    assert take_in(first + first[:5]) and found() == _history(landed, first)
    assert not take_in(first) and not take_in(landed, current=False)
    assert take_in(second) and found() == _history(landed, first, second)
