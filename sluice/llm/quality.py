"""Quality classifier: a linear support vector machine on naive Bayes features.

A document is the set of its word-shape n-grams. A shape says how a word begins and ends,
how long it is and whether it repeats the word before, so it carries over to words never
seen in training. Each n-gram's indicator is scaled by the log ratio of its smoothed
frequencies in good and bad documents, and dual coordinate descent fits a linear
hinge-loss model to the scaled indicators. A logistic curve, fitted to
documents kept out of that fit, turns margins into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import map_texts, packed, read_table, unpacked
from sluice.llm.labelled import fit_logistic, held_out, probability, training_sample
from sluice.llm.tokens import Texts, mix

BITS = 18


def _classes() -> np.ndarray:
    table = np.zeros(256, np.uint64)
    for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                      b".,;:'\"()-", b"!?", b"#$%&*<>@^~", b"|/\\_=+[]{}`"), 1):
        table[list(members)] = number
    return table


#: Class of each byte; 0 for all else, such as bytes of letters beyond ASCII.
BYTE_CLASS = _classes()


def shape_ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shape n-grams (1 to 3 words) of each text: text numbers and n-gram numbers, sorted."""
    words = Texts(texts)
    if not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(words.data, np.uint8)
    owner = np.repeat(np.arange(len(texts)), words.sizes())
    length = words.ends - words.starts
    shape = BYTE_CLASS[data[words.starts]]
    shape = shape * np.uint64(8) + BYTE_CLASS[data[np.minimum(words.starts + 1, words.ends - 1)]]
    shape = shape * np.uint64(8) + BYTE_CLASS[data[words.ends - 1]]
    shape = shape * np.uint64(8) + np.minimum(np.log2(length), 6).astype(np.uint64)
    same = np.zeros(len(shape), np.uint64)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    shape = shape * np.uint64(2) + same + np.uint64(1)
    keys = []
    for n in (1, 2, 3):
        if len(shape) < n:
            break
        code = np.zeros(len(shape) - n + 1, np.uint64)
        for i in range(n):
            code = code * np.uint64(1 << 14) + shape[i:len(shape) - n + 1 + i]
        inside = owner[:len(code)] == owner[n - 1:]
        feature = (mix(code) >> np.uint64(64 - BITS)).astype(np.int64)
        keys.append(((owner[:len(code)] << BITS) | feature)[inside])
    found = np.unique(np.concatenate(keys))
    return found >> BITS, found & ((1 << BITS) - 1)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the n-grams, log ratios included; ``curve``: offset and slope of the calibration."""

    weights: np.ndarray
    norms: np.ndarray
    bias: float
    curve: np.ndarray

    def margins(self, texts: list[bytes]) -> np.ndarray:
        owner, feature = shape_ngrams(texts)
        total = np.bincount(owner, self.weights[feature], len(texts))
        norm = np.sqrt(np.bincount(owner, self.norms[feature], len(texts)))
        return total / np.maximum(norm, 1e-9) + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return probability(self.curve[0] + self.curve[1] * self.margins(texts))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, cost: float,
                            passes: int, seed: int = 0) -> np.ndarray:
    """Weights of the L2-regularised squared-hinge-loss model; ``rows`` are (columns, values), ``labels`` 1 or -1."""
    weights, alpha, rng = np.zeros(size), np.zeros(len(rows)), np.random.default_rng(seed)
    ease = 1 / (2 * cost)
    norms = [float(v @ v) + ease for _, v in rows]
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            slope = labels[i] * float(weights[at] @ values) - 1 + ease * alpha[i]
            new = max(alpha[i] - slope / norms[i], 0.0)
            if new != alpha[i]:
                weights[at] += (new - alpha[i]) * labels[i] * values
                alpha[i] = new
    return weights


def fit_quality(texts: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 8) -> QualityModel:
    """Fit on the n-gram sets of labelled documents (label 1: good). One in five serves the calibration only."""
    size = 1 << BITS
    labels = np.asarray(labels, int)
    fit = np.arange(len(texts)) % 5 != 0
    counts = np.ones((2, size))
    for label in (0, 1):
        chosen = [t for t, y, use in zip(texts, labels, fit) if use and y == label]
        if chosen:
            counts[label] += np.bincount(np.concatenate(chosen), minlength=size)
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def row(text):
        values = ratio[text]
        return np.append(text, size), np.append(values / max(np.sqrt(values @ values), 1e-9), 1.0)

    rows = [row(t) for t in texts]
    fitted = dual_coordinate_descent([r for r, use in zip(rows, fit) if use], np.where(labels[fit] == 1, 1, -1),
                                     size + 1, cost, passes)
    margins = np.array([fitted[at] @ values for at, values in rows])
    rest = ~fit if (~fit).sum() >= 50 else np.ones(len(rows), bool)
    curve = fit_logistic(np.stack([np.ones(rest.sum()), margins[rest]], 1), labels[rest], 0.1)
    return QualityModel(fitted[:size] * ratio, ratio ** 2, float(fitted[size]), curve)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    The driver gets only their n-gram sets. Without labelled rows every score is one half.
    """
    def sets(texts: list[bytes]):
        owner, feature = shape_ngrams(texts)
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [[feature[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]]

    sample = training_sample(docs, labels, "quality", max_rows)
    rows = map_texts(sample.select("label", "text"), F.col("text"), sets, "ngrams binary").select("label", "ngrams").collect()
    rows.sort(key=lambda r: (bytes(r["ngrams"]), r["label"]))
    order = np.random.default_rng(0).permutation(len(rows))
    return fit_quality([np.frombuffer(rows[i]["ngrams"], np.int32) for i in order],
                       np.array([rows[i]["label"] for i in order], int))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without n-grams. Columns of ``docs`` named like an added column are replaced.
    """
    scored = map_texts(docs.select(packed(docs).alias("doc"), "text"), F.col("text"),
                       lambda texts: [model.scores(texts)], "score double")
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return scored.select(*unpacked(scored, "doc", "score", "predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
