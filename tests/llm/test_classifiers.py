"""Held-out accuracy on made-up labelled texts. The insults are placeholders invented for the test."""

import random

import numpy as np

from sluice.llm.labelled import held_out
from sluice.llm.quality import score_quality, train_quality_model
from sluice.llm.toxicity import fit_toxicity, score_toxicity, train_toxicity_model

from tests.llm.words import ODD, text


def accuracy(scored, labels):
    rows = scored.withColumn("held", held_out(scored.doc_id)).where("held").collect()
    return sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows)


def test_quality(documents, spark):
    labels = {i: int(i % 4 != 0) for i in range(600)}
    rows = [(i, text(i, 50) if y else text(i, 50).upper().replace(" ", "!! ")) for i, y in labels.items()]
    table = spark.createDataFrame([*labels.items(), (None, 1), (5, None)], "doc_id long, quality int")
    docs = documents(*rows)
    model = train_quality_model(docs, table)
    assert accuracy(score_quality(docs, model), labels) > 0.95
    odd = score_quality(documents(*enumerate(ODD)), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity(documents, spark):
    rng, labels = random.Random(1), {i: int(i % 5 == 1) for i in range(1000)}
    insults = ["blorgface", "snivelwit", "gruntlump", "mudbrained"]
    rows = []
    for i, y in labels.items():
        words = text(i, 60).split()
        for insult in insults if y else ():
            words.insert(rng.randrange(60), insult)
        rows.append((i, " ".join(words)))
    docs = documents(*rows)
    model = train_toxicity_model(docs, spark.createDataFrame(list(labels.items()), "doc_id long, toxic int"))
    assert accuracy(score_toxicity(docs, model), labels) > 0.95
    odd = score_toxicity(documents(*enumerate(ODD)), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_insults_that_begin_alike_are_all_learned():
    insults = [b"mudbrained", b"mudbrawler", b"mudbreath"]
    labels = np.arange(600) % 4 == 1
    texts = [text(i, 60).encode() + (b" " + insults[i // 4 % 3] + b" end" if y else b" end") for i, y in enumerate(labels)]
    model = fit_toxicity(texts, labels)
    assert all(b" " + i in model.toxic and b" " + i not in model.ordinary for i in insults)


def test_long_documents_are_learned_from(documents, spark):
    rows = []
    for i in range(300):
        words = text(i, 2000).split()
        rows.append((i, " ".join(w + " blorgface" * (i % 4 == 1 and k % 40 == 0) for k, w in enumerate(words))))
    labels = spark.createDataFrame([(i, int(i % 4 == 1)) for i, _ in rows], "doc_id long, toxic int")
    model = train_toxicity_model(documents(*rows), labels, max_bytes=4000)
    assert min(len(t) for _, t in rows) > 4000 and b" blorgface" in model.toxic and b" blorgface" not in model.ordinary


def test_without_labels_scores_are_undecided(documents, spark):
    docs = documents((1, "a b c"), (2, None))
    assert {r.score for r in score_quality(docs, train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))).collect()} == {0.5}
    assert {r.score for r in score_toxicity(docs, train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))).collect()} == {0.5}
