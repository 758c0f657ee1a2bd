"""Remove word sequences that occur more than once in the corpus.

A run of ``SPAN`` words is an edge of the corpus's de Bruijn graph, from its first ``SPAN - 1``
words to its last. Edges met in two places or more are found by their hashes through the blocks'
exchange. Repeated edges that follow each other in a document are one path and are compacted
there to a span of words, which keeps exact source coordinates at branches too. All words of such spans go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.blocks import answer, ask, pack_blocks, pack_sorted, part_bits, part_bounds, unpack_sorted
from sluice.llm.common import read_table, unpacked
from sluice.llm.tokens import Texts, window_hashes

SPAN = 35


def _edges(words: Texts, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``span`` words inside one text, and their first words."""
    hashes = window_hashes(words.hashes, span)
    inside = np.zeros(len(words.hashes) + 1, bool)
    for start, end in zip(words.bounds[:-1], words.bounds[1:]):
        inside[start:max(start, end - span + 1)] = True
    starts = np.flatnonzero(inside[:len(hashes)])
    return hashes[starts], starts


def repeated_edges(blocks: DataFrame, span: int) -> DataFrame:
    """For each block and part: a bit for each of its distinct edges, set if another block has it too."""
    bits = part_bits(blocks)

    def edges(texts: list[bytes], _) -> Iterator[tuple]:
        distinct = np.unique(_edges(Texts(texts), span)[0])
        bounds = part_bounds(distinct, bits)
        for part in np.flatnonzero(np.diff(bounds)):
            yield int(part), pack_sorted(distinct[bounds[part]:bounds[part + 1]])

    def meet(table: pa.Table) -> pa.Table:
        lists = [unpack_sorted(v.as_buffer()) for v in table.column("edges")]
        every = np.sort(np.concatenate(lists))
        repeated = np.unique(every[1:][every[1:] == every[:-1]])
        flags = []
        for values in lists:
            at = np.minimum(np.searchsorted(repeated, values), max(len(repeated) - 1, 0))
            flags.append(np.packbits(repeated[at] == values if len(repeated) else np.zeros(len(values), bool)).tobytes())
        return pa.table({"block": table.column("block"), "part": table.column("part"), "flags": pa.array(flags, pa.binary())})

    asked = ask(blocks, edges, "part int, edges binary")
    return asked.groupBy("part").applyInArrow(meet, "block long, part int, flags binary")


def remove_repeated_spans(docs: DataFrame, span: int = SPAN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``text`` as the kept words, joined by single spaces.

    Texts with fewer than ``span`` words, empty and null ones lose nothing; a null text becomes empty. Repeated rows repeat each other's words.
    Columns of ``docs`` named like an added column are replaced.
    """
    blocks = pack_blocks(docs)
    bits = part_bits(blocks)

    def clean(texts: list[bytes], answers: dict[int, tuple]) -> list:
        words = Texts(texts)
        edges, starts = _edges(words, span)
        distinct, index, counts = np.unique(edges, return_inverse=True, return_counts=True)
        repeated, bounds = counts > 1, part_bounds(distinct, bits)
        for part, (flags,) in answers.items():
            start, end = bounds[part], bounds[part + 1]
            repeated[start:end] |= np.unpackbits(np.frombuffer(flags, np.uint8), count=end - start).astype(bool)
        change = np.zeros(len(words.hashes) + 1, np.int64)
        first = starts[repeated[index]] if len(starts) else starts
        change[first] += 1
        np.subtract.at(change, first + span, 1)
        removed = np.cumsum(change[:-1]) > 0
        gone = np.concatenate([[0], np.cumsum(removed)])[words.bounds]
        texts_ = []
        for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
            parts = texts[i].split()
            if gone[i + 1] > gone[i]:
                parts = [parts[k] for k in np.flatnonzero(~removed[start:end])]
            texts_.append(b" ".join(parts))
        return [words.sizes(), np.diff(gone), texts_]

    out = answer(blocks, repeated_edges(blocks, span), clean, "n_words long, n_removed long, text binary")
    return out.withColumn("text", F.col("text").cast("string")).select(*unpacked(out, "doc", "n_words", "n_removed", "text"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_spans(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
