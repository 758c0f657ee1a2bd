"""Blocks of documents that ask the rest of the corpus about their words.

Some questions concern every word or word window of a corpus: does it occur elsewhere, how
often? One row for each would be far too much to shuffle. Instead, documents are packed
into blocks of a few megabytes. A block sends the distinct values it asks about as one array
for each part of the value range; each part answers all blocks with arrays in the same order. A value
that occurs everywhere is sent once a block, so no value weighs on a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.common import materialize, packed, utf8
from sluice.llm.tokens import groups_of

BLOCK_BYTES = 8 << 20
#: Text bytes for each part of the value range, on average.
PART_BYTES = 16 << 20


def pack_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row a block: ``block``, its ``docs`` (all columns but ``text``), their text ``sizes`` and the texts, compressed."""
    others = docs.select(*[f"`{c}`" for c in docs.columns if c != "text"])
    rows = docs.select(packed(others).alias("doc"), utf8("text").alias("text"))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(rows.schema["doc"].dataType)),
                           T.StructField("sizes", T.ArrayType(T.LongType())), T.StructField("bytes", T.LongType()),
                           T.StructField("body", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, packer = TaskContext.get().partitionId() << 32, zstandard.ZstdCompressor(level=1)
        waiting, size = [], 0

        def block():
            nonlocal number, waiting, size
            table = pa.Table.from_batches(waiting).combine_chunks()
            texts = table.column("text").to_pylist()
            number, waiting, size = number + 1, [], 0
            lengths = [len(t) for t in texts]
            doc = table.column("doc").combine_chunks()
            whole = pa.array([0, len(texts)], pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array([number - 1]), pa.ListArray.from_arrays(whole, doc.chunk(0) if isinstance(doc, pa.ChunkedArray) else doc),
                pa.array([lengths], pa.list_(pa.int64())), pa.array([sum(lengths)]), pa.array([packer.compress(b"".join(texts))])],
                names=schema.names)

        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).to_pylist()
            for start, end in groups_of(sizes, block_bytes):
                part = sum(sizes[start:end])
                if waiting and size + part > block_bytes:
                    yield block()
                waiting.append(batch.slice(start, end - start))
                size += part
        if waiting:
            yield block()

    return materialize(rows.mapInArrow(pack, schema), "blocks")


def texts_of(body: bytes, sizes: list[int]) -> list[bytes]:
    joined, at = zstandard.ZstdDecompressor().decompress(body, max_output_size=sum(sizes) or 1), 0
    texts = []
    for size in sizes:
        texts.append(joined[at:at + size])
        at += size
    return texts


def part_bits(blocks: DataFrame) -> int:
    """Leading bits of a value that name its part, for parts of even size however large the corpus."""
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    return max(4, int(np.ceil(np.log2(max(total / PART_BYTES, 1)))))


def part_bounds(values: np.ndarray, bits: int) -> np.ndarray:
    """Where each part starts in sorted 64-bit ``values``, and the end."""
    firsts = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate([[0], np.searchsorted(values, firsts), [len(values)]])


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, byte by byte, so that the shuffle's compression removes the empty high bytes."""
    return np.diff(values, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_sorted(data: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def ask(blocks: DataFrame, questions: Callable[[list[bytes], list], Iterator[tuple]], schema: str) -> DataFrame:
    """Rows of ``schema`` after ``block`` that ``questions`` makes of each block's texts and documents."""
    full = T.StructType.fromDDL("block long, " + schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            rows = list(questions(texts_of(row["body"].as_py(), row["sizes"].as_py()), row["docs"].values if row["docs"].is_valid else []))
            if rows:
                number = row["block"].as_py()
                yield pa.RecordBatch.from_pylist([dict(zip(full.names, (number, *r))) for r in rows], arrow_schema(full))

    return blocks.mapInArrow(run, full)


def arrow_schema(schema: T.StructType) -> pa.Schema:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(),
             "array<bigint>": pa.list_(pa.int64())}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in schema.fields])


def answer(blocks: DataFrame, answers: DataFrame, function: Callable[[list[bytes], dict[int, tuple]], list], added: str) -> DataFrame:
    """The documents of all blocks with the columns ``added`` that ``function`` makes of a block's texts and its answers.

    ``answers`` has ``block``, ``part`` and data columns; ``function`` gets their values by part.
    """
    data = [c for c in answers.columns if c not in ("block", "part")]
    gathered = answers.groupBy("block").agg(F.collect_list(F.struct("part", *data)).alias("answers"))
    new = T.StructType.fromDDL(added)
    schema = T.StructType([T.StructField("doc", blocks.schema["docs"].dataType.elementType), *new.fields])
    types = arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            given = {a["part"]: tuple(a[d] for d in data) for a in row["answers"].as_py() or []}
            values = function(texts_of(row["body"].as_py(), row["sizes"].as_py()), given)
            out = pa.RecordBatch.from_arrays([row["docs"].values, *[pa.array(v, f.type) for v, f in zip(values, types)]], names=schema.names)
            for at in range(0, out.num_rows, 5000):
                yield out.slice(at, 5000)

    return blocks.join(gathered, "block", "left").select("docs", "sizes", "body", "answers").mapInArrow(run, schema)
