"""Toxicity by compression distance: which of two dictionaries shortens a text more?

Two Zstandard dictionaries are made from labelled documents. Both hold the words common
to all documents; one also holds the strings typical of toxic documents, the other the same strings
with their first bytes blanked, so that word endings help both alike. A window that compresses
better with the toxic dictionary contains such strings. How many windows pass each of several savings, in bytes, is calibrated on
labelled documents to a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import map_texts, packed, read_table, unpacked
from sluice.llm.labelled import fit_logistic, held_out, probability, training_sample
from sluice.llm.tokens import Texts, ascii_lower

WINDOW_WORDS = 16
#: Bytes at the start of a typical string, its space included, that only the toxic dictionary has.
BLANKED = 4
#: Zstandard doesn't look for matches that start in a dictionary's last 8 bytes.
PADDING = b" " * 9
SAVINGS = (1, 2, 3, 4, 5, 6, 8, 10)
SEARCH = {"window_log": 17, "hash_log": 16, "chain_log": 17, "search_log": 6, "min_match": 4, "target_length": 32,
          "strategy": zstandard.STRATEGY_LAZY2, "write_content_size": 0, "write_checksum": 0, "write_dict_id": 0}


def beginnings(text: bytes, shortest: int = 5, longest: int = 12) -> set[bytes]:
    """Distinct beginnings of the words, white space around a word included."""
    return {word[:n] for w in set(ascii_lower(text).split()) for word in (b" " + w + b" ",)
            for n in range(shortest, min(longest, len(word)) + 1)}


def typical_strings(texts: list[bytes], labels: np.ndarray, least_z: float = 8, least_share: float = 0.02,
                    least_ratio: float = 6) -> list[bytes]:
    """All word beginnings far more frequent in documents of label 1, sharpest first."""
    total = [int((labels == y).sum()) for y in (0, 1)]
    if not total[0] or not total[1]:
        return []
    seen = [Counter(), Counter()]
    for text, label in zip(texts, labels):
        seen[label].update(beginnings(text))

    def z(string):
        a, b = seen[1][string], seen[0][string]
        p = (a + b) / sum(total)
        return (a / total[1] - b / total[0]) / math.sqrt(p * (1 - p) * (1 / total[0] + 1 / total[1]) + 1e-12)

    scores = {s: z(s) for s, n in seen[1].items() if n >= max(3, least_share * total[1])}
    return sorted((s for s, score in scores.items()
                   if score > least_z and seen[1][s] * total[0] >= least_ratio * seen[0][s] * total[1]),
                  key=lambda s: (-scores[s], -len(s), s))


@dataclass(frozen=True)
class ToxicityModel:
    """Contents of the two dictionaries, and the weights of the calibration."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    @cached_property
    def _compressors(self):
        made = []
        for content in (self.toxic, self.ordinary):
            settings = zstandard.ZstdCompressionParameters(**SEARCH)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        return made

    def __getstate__(self):
        return {"toxic": self.toxic, "ordinary": self.ordinary, "weights": self.weights}

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text: 1, and how many windows, and which share of them, save so many bytes."""
        words, (toxic, ordinary) = Texts(texts, lower=True), self._compressors
        owners, saved = [], []
        for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            for at in range(start, end, WINDOW_WORDS):
                window = b" " + words.data[words.starts[at]:words.ends[min(at + WINDOW_WORDS, end) - 1]] + b" "
                owners.append(i)
                saved.append(len(ordinary.compress(window)) - len(toxic.compress(window)))
        owners, saved = np.array(owners, np.int64), np.array(saved, np.int64)
        count = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        columns = [np.ones(len(texts))]
        for least in SAVINGS:
            passing = np.bincount(owners[saved >= least], minlength=len(texts))
            columns += [np.log1p(passing), passing / count]
        return np.stack(columns, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return probability(self.features(texts) @ self.weights)


def fit_toxicity(texts: list[bytes], labels: np.ndarray, common_words: int = 3000) -> ToxicityModel:
    """Make the dictionaries and the calibration from labelled documents (label 1: toxic)."""
    labels = np.asarray(labels, int)
    typical = typical_strings(texts, labels)
    common = Counter()
    for text in texts:
        common.update(set(ascii_lower(text).split()))
    shared = sorted(common, key=lambda w: (-common[w], w))[:common_words]
    shared = [w for w in reversed(shared) if not any((b" " + w + b" ").startswith(t) for t in typical)]
    # A string that begins another one is in the dictionary with it. The sharpest come last, where references are shortest.
    continued = {t[:n] for t in typical for n in range(len(t))}
    special = [t for t in reversed(typical) if t not in continued]
    base, blanked = b" " + b" ".join(shared), [b"\0" * BLANKED + t[BLANKED:] for t in special]
    model = ToxicityModel(base + b"".join(special) + PADDING, base + b"".join(blanked) + PADDING, np.zeros(1 + 2 * len(SAVINGS)))
    if not texts:
        return model
    features = np.concatenate([model.features(texts[i:i + 200]) for i in range(0, len(texts), 200)])
    return ToxicityModel(model.toxic, model.ordinary, fit_logistic(features, labels))


def excerpts(text: Column, most: int, pieces: int = 20) -> Column:
    """The bytes of ``text``, or of a longer one than ``most`` as many, in pieces from places spread evenly over it."""
    data, size = text.cast("binary"), F.octet_length(text)
    parts = [F.substring(data, F.floor(size * (i / pieces)).cast("int") + 1, F.lit(most // pieces)) for i in range(pieces)]
    return F.when(size <= most, data).otherwise(F.concat(*[p for part in parts for p in (part, F.lit(b" "))]))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = 5000, max_bytes: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold, on the driver.

    Of documents longer than ``max_bytes``, so much is learned from, in pieces of the whole text (scoring reads all of it), so
    the sample stays at about their product. Without labelled rows every score is one half.
    """
    sample = training_sample(docs.where("text IS NOT NULL"), labels, "toxic", max_rows)
    rows = sorted((bytes(r["text"]), r["label"]) for r in sample.select(excerpts(F.col("text"), max_bytes).alias("text"), "label").collect())
    return fit_toxicity([t for t, _ in rows], np.array([y for _, y in rows], int))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from ``threshold`` on).

    Null and empty texts get the score of a text without windows. Columns of ``docs`` named like an added column are replaced.
    """
    scored = map_texts(docs.select(packed(docs).alias("doc"), "text"), F.col("text"),
                       lambda texts: [model.scores(texts)], "score double")
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return scored.select(*unpacked(scored, "doc", "score", "predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
