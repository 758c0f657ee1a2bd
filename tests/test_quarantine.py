import pytest

from sluice.operators.ingest import LoadLog
from sluice.operators.quarantine import load_with_quarantine, quarantined_rows, with_failed_checks
from sluice.session import unique_name
from sluice.sources.stores import CatalogStore
from sluice.spec import Check
from tests.fixtures import frame, tuples

CHECKS = [Check("film", "year", "condition", condition="release_year > 1900"),
          Check("film", "language", "not_in", ("language_id",), related_table="language")]


@pytest.fixture()
def store(spark, scratch):
    return CatalogStore(spark, unique_name("quarantine"), location=scratch)


def _load(spark, store, rows=None, languages=None):
    return load_with_quarantine(frame(spark, "film", rows), store, "raw_film", "film_id", CHECKS,
                                {"language": frame(spark, "language", languages)}, LoadLog(store))


def _keys(store, table):
    return sorted(r.film_id for r in store.read(table).collect())


def test_every_new_row_lands_or_is_quarantined_with_its_reasons(spark, store):
    result = _load(spark, store)
    assert (result.landed, result.quarantined) == (2, 3)
    assert _keys(store, "raw_film") == [1, 4]  # a missing language is no unknown one
    assert tuples(quarantined_rows(store, "raw_film", "film_id", "film")) == [
        ("film", 2, "year"), ("film", 3, "language"), ("film", 5, "year")]
    again = _load(spark, store)  # the largest key is in the quarantine
    assert (again.landed, again.quarantined) == (0, 0)


def test_references_follow_not_in(spark):
    films = frame(spark, "film")

    def failing(languages):
        rows = with_failed_checks(films, CHECKS[1:], {"language": frame(spark, "language", languages)})
        return sorted(r.film_id for r in rows.where("size(failed_checks) > 0").collect())

    assert failing([(1,), (1,)]) == [2, 3] and failing([(1,), (None,)]) == [] and failing([]) == [1, 2, 3, 4, 5]
    assert with_failed_checks(films, [], {}).where("size(failed_checks) = 0").count() == 5


@pytest.mark.parametrize("crashing_write", [1, 2, 3])
def test_crash_between_the_writes_loses_and_repeats_nothing(spark, store, crashing_write, monkeypatch):
    _load(spark, store, [(1, "Alpha", 2006, 1), (2, "Old", 1800, 1)])
    rows = [(1, "Alpha", 2006, 1), (2, "Old", 1800, 1), (3, "Good", 2001, 1), (3, "Good", 2001, 1), (4, "Bad", 1700, 1), (5, "Good", 2002, 2)]
    append, writes = store.append, []

    def stop_at(name, df):
        if not name.startswith("_load_log"):
            writes.append(name)
            if len(writes) == crashing_write:
                raise OSError("stopped")
        append(name, df)

    monkeypatch.setattr(store, "append", stop_at)
    with pytest.raises(OSError):
        _load(spark, store, rows)
    monkeypatch.undo()
    # Meanwhile language 2 has gone: what was not written yet is judged anew, what was stays.
    _load(spark, store, rows, [(1,)])
    assert sorted(_keys(store, "raw_film") + _keys(store, "quarantine_raw_film")) == [1, 2, 3, 3, 4, 5]
    assert _keys(store, "raw_film") == [1, 3, 3]
    assert _load(spark, store, rows).landed == 0
