"""Packing tokenized documents into training sequences of one length, with little padding.

Every document is cut into full sequences; what is left of it, shorter than a sequence, is
packed with the rests of others by first-fit decreasing: longest first, each into the first
sequence with room. A tournament tree over the room left finds that sequence in a few steps.

Documents are dealt out at random first. Each task then packs its own in groups that fit in
memory, so nothing but the texts is shuffled, and each group sees the corpus's mix of lengths.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sluice.llm.common import packed, read_table, unpacked, utf8

SEQUENCE_LENGTH = 2048

#: Tokens of document rests that are packed together.
GROUP_TOKENS = 1 << 22

#: Text bytes of a task, and the least for which another task is worth its start.
TASK_BYTES, LEAST_TASK_BYTES = 32 << 20, 2 << 20

_SLICE = 1 << 20
_CLOSING = ".,;:!?"


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit numbers, each distinct word encoded once.

    For tokenizers that lower-case, drop white space and never join letters with other
    characters: their tokens of a text are those of its words, one after the other.
    """

    def __init__(self, tokenizer: Tokenizer, words: int = 1_000_000):
        super().__init__()
        self.tokenizer, self.model, self.words = tokenizer, tokenizer.model, words

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        letters = text.rstrip(_CLOSING)
        if len(letters) < len(text) and letters.isalpha():
            ids = self[letters.encode()] + self[text[len(letters):].encode()]
        elif text.isascii() and text.isalpha():
            # Nothing to normalize or to split: straight to the merges.
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(text.lower())])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= self.words:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a whole text, read in slices that end at white space."""
        parts, at = [], 0
        while at < len(text):
            end = at + _SLICE
            while end < len(text) and not text[end:end + 1].isspace():
                end += 1
            parts.extend(map(self.__getitem__, text[at:end].split()))
            at = end
        return b"".join(parts)


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The encoder for a tokenizer given as JSON; a worker process keeps it from task to task."""
    return WordIds(Tokenizer.from_str(tokenizer))


def first_fit_decreasing(lengths: list[int], capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the first bin with room for it."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    room = [capacity] * (2 * leaves)  # of a bin at the leaves, the most of any bin below elsewhere
    bins = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        length, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[item] = node - leaves
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


class _Packer:
    """Collects the pieces of one task and gives them their sequences, group by group."""

    def __init__(self, length: int, first_sequence: int, names: list[str]):
        self.length, self.sequence, self.names = length, first_sequence, names
        self.clear()

    def clear(self) -> None:
        self.docs, self.rows, self.starts, self.ids, self.totals = [], [], [], [], []
        self.offset = self.tokens = 0

    def add(self, docs: pa.Array, ids: list[bytes]) -> None:
        for row, body in enumerate(ids):
            for start in range(0, len(body), 4 * self.length):
                self.rows.append(self.offset + row)
                self.starts.append(start // 4)
                self.ids.append(body[start:start + 4 * self.length])
                self.totals.append(len(body) // 4)
            self.tokens += len(body) // 4
        self.docs.append(docs)
        self.offset += len(docs)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            lengths = np.array([len(i) // 4 for i in self.ids], np.int64)
            # Full pieces come first and fill a sequence each.
            sequences = first_fit_decreasing(lengths.tolist(), self.length)
            order = np.argsort(sequences, kind="stable")
            lengths, sequences = lengths[order], sequences[order]
            before = np.cumsum(lengths) - lengths
            offsets = before - before[np.searchsorted(sequences, sequences)]
            docs = pa.concat_arrays(self.docs)
            for at in range(0, len(order), 5000):
                part = order[at:at + 5000]
                columns = [docs.take(pa.array(np.array(self.rows)[part])), pa.array(np.array(self.starts)[part]),
                           pa.array(lengths[at:at + 5000]), pa.array(np.array(self.totals)[part]),
                           pa.array(sequences[at:at + 5000] + self.sequence), pa.array(offsets[at:at + 5000]),
                           pa.array([self.ids[i] for i in part], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=self.names)
            self.sequence += int(sequences[-1]) + 1
        self.clear()


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH, end_id: int = 1,
                   group_tokens: int = GROUP_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a piece of a document: ``docs`` without its text, and where the piece lies.

    Added are ``start`` (tokens of the document before the piece), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence) and ``ids`` (little-endian unsigned
    32-bit token ids). ``tokenizer_file`` is a tokenizer as ``WordIds`` takes it. Every document ends with
    ``end_id``, so a null or empty text is one piece of one token. Repeated rows are packed
    each on its own. Columns of ``docs`` named like an added column are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    text = utf8(F.col(f"`{text_column}`"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-size // TASK_BYTES), min(cores, size // LEAST_TASK_BYTES))
    others = docs.select(*[f"`{c}`" for c in docs.columns if c != text_column])
    rows = docs.select(packed(others).alias("doc"), text.alias("text"), F.col(f"`{id_column}`").alias("id"))
    # Dealt in turn, so that copies spread; in a fixed order, so that a repeated task packs alike.
    dealt = rows.repartition(tasks).sortWithinPartitions(F.xxhash64("id", "text"), "id", "text").select("doc", "text")
    schema = T.StructType([dealt.schema["doc"], *T.StructType.fromDDL(
        "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary").fields])
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer.value).encode
        packer = _Packer(length, TaskContext.get().partitionId() << 40, schema.names)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                packer.add(part.column("doc"), [encode(t.as_py()) + end for t in part.column("text")])
                if packer.tokens >= group_tokens:
                    yield from packer.flush()
        yield from packer.flush()

    out = dealt.mapInArrow(pack, schema)
    return out.select(*unpacked(out, "doc", *schema.names[1:]))


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
