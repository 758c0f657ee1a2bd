"""The stages from documents to shards, on small made-up tables."""

import pytest

import corpus_pipeline as pipeline
from sluice.llm.common import materialize

from tests.llm.words import text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, score string"


def _row(i, words, source="a"):
    return (i, words, "en", source, None, f"size of {i}", "mine", None)


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([("q1", " ".join(f"answer{n}" for n in range(12))), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_keep_values_and_drop_what_they_should(spark, folder):
    good = [_row(i, text(i, 80), "ab"[i % 4 // 2]) for i in range(0, 200, 2)]
    bad = [_row(i, " ".join(f"junk{(i * k) % 40}" for k in range(60))) for i in range(1, 200, 2)]
    copy, leak = _row(301, good[5][1] + " tail"), _row(302, text(7, 50) + " " + " ".join(f"answer{n}" for n in range(12)))
    docs = spark.createDataFrame([*good, *bad, copy, leak, good[3], _row(400, None), _row(401, "")], SCHEMA)
    original = {r.doc_id: tuple(r) for r in docs.collect()}

    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        rows = docs.collect()
        assert all(tuple(r) == original[r.doc_id] for r in rows)
        kept[name] = [r.doc_id for r in rows]
    quality, near, clean, mixed = kept.values()
    assert {r[0] for r in good} <= set(quality) and not {r[0] for r in bad} & set(quality)
    assert set(quality) - set(near) == {301} and near.count(good[3][0]) == 2
    assert set(near) - set(clean) == {302}
    assert set(mixed) <= set(clean)
    shards = pipeline.training_shards(spark, docs, folder)
    assert shards.count() == len(mixed)


def test_stages_of_no_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES[1:]:
        assert stage(spark, docs, folder).count() == 0
