"""Score texts with a context-mixing language model of the corpus, and with word counts as a baseline.

The training documents are counted: their words for the baseline, and for the model what follows each context, which may reach
over several words. Each block of documents asks for what it needs, and each part of the hash range adds up its counts and answers all
blocks. The texts are then read from start to end: the counts stay, while the weights that mix the
contexts' predictions begin alike for every text and learn from each bit of it. So a score depends on the order of the words, but not on other texts read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.blocks import answer, ask, pack_blocks, part_bits, part_bounds
from sluice.llm.common import materialize, read_table, unpacked
from sluice.llm.context_mixing import Spelling, bit_codes, read, sum_by_key
from sluice.llm.labelled import held_out
from sluice.llm.tokens import Texts


def _spaced(texts: list[bytes]) -> list[bytes]:
    """The words of each text in lower case, each followed by a space."""
    return [b" ".join([*text.lower().split(), b""]) for text in texts]


def _squeezed(values: np.ndarray) -> bytes:
    """64-bit values, byte by byte and compressed."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes())


def _unsqueezed(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _packed_keys(keys: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted distinct keys, in less room: how far each context is from the one before, with its number of bytes that follow; and these bytes."""
    context = keys >> np.uint64(8)
    first = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    sizes = np.diff(first, append=len(keys)).astype(np.uint64) - np.uint64(1)
    following = zstandard.ZstdCompressor(level=1).compress(keys.astype(np.uint8).tobytes())
    return _squeezed(np.diff(context[first], prepend=np.uint64(0)) | sizes << np.uint64(56)), following


def _unpacked_keys(contexts: bytes, following: bytes) -> np.ndarray:
    steps = _unsqueezed(contexts).view(np.uint64)
    context = np.cumsum(steps & np.uint64((1 << 56) - 1), dtype=np.uint64)
    return np.repeat(context << np.uint64(8), (steps >> np.uint64(56)).astype(np.int64) + 1) | np.frombuffer(zstandard.ZstdDecompressor().decompress(following), np.uint8)


def ask_counts(blocks: DataFrame, bits: int) -> DataFrame:
    """The distinct words and context keys of each block, by part, and how often its training documents have them."""
    def questions(texts: list[bytes], docs: pa.StructArray) -> Iterator[tuple]:
        training = np.array(docs.field("training").to_pylist(), bool)
        words = Texts(texts, lower=True)
        distinct, counts, _ = sum_by_key(words.hashes, np.repeat(training, words.sizes()).astype(np.int64))
        contexts = Spelling(_spaced(texts), training)
        of_words, of_keys = part_bounds(distinct, bits), part_bounds(contexts.keys, bits)
        for part in range(1 << bits):
            w, k = slice(*of_words[part:part + 2]), slice(*of_keys[part:part + 2])
            if w.start < w.stop or k.start < k.stop:
                yield (part, _squeezed(np.diff(distinct[w], prepend=np.uint64(0))), _squeezed(counts[w]), *_packed_keys(contexts.keys[k]),
                       _squeezed(contexts.counts[k]))

    return ask(blocks, questions, "part int, words binary, word_counts binary, contexts binary, following binary, key_counts binary")


def answer_counts(asked: DataFrame) -> DataFrame:
    """For each block and part, the ``counts`` of its words in all training documents and the ``codes`` of its keys' bits, as changes from bit to bit, in the order asked.

    One row of each part has the number of its words there (``tokens``) and of distinct ones (``known``), the others 0.
    """
    def add(table: pa.Table) -> pa.Table:
        def summed(asked_for: list[np.ndarray], counts: str):
            distinct, total, index = sum_by_key(np.concatenate(asked_for), np.concatenate([_unsqueezed(v.as_py()) for v in table.column(counts)]))
            return distinct, total, np.split(index, np.cumsum([len(a) for a in asked_for])[:-1])

        _, total, of_words = summed([np.cumsum(_unsqueezed(v.as_py()).view(np.uint64), dtype=np.uint64) for v in table.column("words")], "word_counts")
        keys, key_total, of_keys = summed([_unpacked_keys(c.as_py(), f.as_py()) for c, f in zip(table.column("contexts"), table.column("following"))], "key_counts")
        # A bit's code is often that of the bit before, so only changes are sent.
        codes, others = np.diff(bit_codes(keys, key_total), axis=0, prepend=np.uint8(0)), [0] * (table.num_rows - 1)
        packer = zstandard.ZstdCompressor(level=1)
        return pa.table({"block": table.column("block"), "part": table.column("part"), "counts": pa.array([_squeezed(total[i]) for i in of_words], pa.binary()),
                         "codes": pa.array([packer.compress(codes[:, i].tobytes()) for i in of_keys], pa.binary()),
                         "tokens": pa.array([int(total.sum()), *others]), "known": pa.array([int((total > 0).sum()), *others])})

    answered = asked.groupBy("part").applyInArrow(add, "block long, part int, counts binary, codes binary, tokens long, known long")
    return materialize(answered, "context-counts")


def score_texts(docs: DataFrame, training: str = "training") -> DataFrame:
    """``docs`` without ``text``, with what the model and the word counts say of each text.

    Learns from the rows where the column ``training`` is true. Added: ``n_tokens`` (words and one end), ``n_known`` (of them seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by counts plus one), ``score`` (by the model) and
    ``bits_per_byte`` (of the words, a space after each and the end). A null text is an empty one: an end alone. Columns
    of ``docs`` named like an added column are replaced.
    """
    blocks = pack_blocks(docs.withColumn("training", F.coalesce(F.col(training), F.lit(False))))
    bits = part_bits(blocks)
    answers = answer_counts(ask_counts(blocks, bits))
    ends = docs.where(F.col(training)).count()
    total = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("known"), F.lit(0))).first()
    train_tokens = total[0] + ends
    floor = np.log10(train_tokens + total[1] + (ends > 0) + 1)

    def score(texts: list[bytes], given: dict[int, tuple]) -> list:
        words, spaced = Texts(texts, lower=True), _spaced(texts)
        distinct, index = np.unique(words.hashes, return_inverse=True)
        parts = sorted(given)
        counts = np.concatenate([np.zeros(0, np.int64), *(_unsqueezed(given[p][0]) for p in parts)])
        changes = [np.frombuffer(zstandard.ZstdDecompressor().decompress(given[p][1]), np.uint8).reshape(8, -1) for p in parts]
        codes = np.concatenate([np.cumsum(c, axis=0, dtype=np.uint8).T for c in changes])
        owner = np.repeat(np.arange(len(texts)), words.sizes())

        def by_text(values, end):
            return np.bincount(owner, values[index], len(texts)) + end

        score_ = read(spaced, codes)
        return [words.sizes() + 1, by_text(counts > 0, ends > 0).astype(np.int64), np.full(len(texts), train_tokens),
                by_text(np.log10(counts + 1) - floor, np.log10(ends + 1) - floor), score_,
                -score_ * np.log2(10) / np.array([len(t) + 1 for t in spaced])]

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
    out = answer(blocks, answers.select("block", "part", "counts", "codes"), score,
                 "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    return out.select(*unpacked(out, "doc", *added))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of every document; those with a fold number of 2 of 7 are never learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held_out(F.col("doc_id"), 7, 2).alias("held_out"))
    scored = score_texts(docs.withColumn("training", ~F.col("held_out")))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
