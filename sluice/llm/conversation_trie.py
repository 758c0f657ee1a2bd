"""The trie of conversation beginnings: what many conversations share, and what sharing it saves.

A node is a distinct sequence of first turns. Conversations that start alike share its nodes, so a
prompt cache or a training run that handles each node once saves the turns of all but one of them.

Most nodes belong to one conversation only, as conversations soon part. A count-min sketch of
the nodes' digests finds them: where it counts one, there is no other, and the node's row is
made on the spot. Only nodes that may be shared are shuffled and counted exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import join_split, materialize

#: The digest of the empty beginning.
ROOT = bytes(16)

#: Slots of each of the sketch's two rows, at most; with one bit a slot, 32 MB are broadcast then. On larger
#: corpora the sketch proves fewer nodes unshared, and more of them are counted exactly.
MAX_SLOTS = 1 << 27
_PART = 1 << 20

#: Conversation ids that are joined into one text at a time.
_ID_RANGE = 1 << 16

_NODES = "conv_id long, depth long, node binary, parent binary, cost long, last boolean"
_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of turns that are sorted by conversation and place; a row is held back until the next one is known."""
    conversation, node, depth, held = None, ROOT, 0, []
    names = ["conv_id", "depth", "node", "parent", "cost", "last"]

    def rows(found: list, following: int | None) -> pa.RecordBatch:
        ids = [r[0] for r in found] + [following]
        columns = [*zip(*found), [a != b for a, b in zip(ids, ids[1:])]]
        types = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        found = held
        for conv_id, turn, cost in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "cost")]):
            if conv_id != conversation:
                conversation, node, depth = conv_id, ROOT, 0
            parent, depth = node, depth + 1
            node = hashlib.blake2b(parent + turn, digest_size=16).digest()
            found.append((conv_id, depth, node, parent, cost))
        held = found[-1:]
        if len(found) > 1:
            yield rows(found[:-1], found[-1][0])
    if held:
        yield rows(held, None)


def conversation_nodes(turns: DataFrame) -> DataFrame:
    """The nodes that each conversation passes: ``conv_id``, ``depth``, digests of ``node`` and ``parent``, ``cost``, ``last``.

    Turns are reduced to digests before they are shuffled.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    short = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "position", digest.alias("turn"), F.char_length(text).cast("long").alias("cost"))
    ordered = short.repartition("conv_id").sortWithinPartitions("conv_id", F.col("position").asc_nulls_first(), "turn")
    return materialize(ordered.select("conv_id", "turn", "cost").mapInArrow(_chain, _NODES), "conversation_nodes")


# --- the sketch ---------------------------------------------------------------------


def _slots(digests: pa.Array, slots: int) -> np.ndarray:
    """Two slots, one for each row of the sketch, for every digest; the second row's follow the first's."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return (halves & np.uint64(slots - 1)).astype(np.int64) + np.array([0, slots])


def crowded_slots(nodes: DataFrame, slots: int) -> np.ndarray:
    """One bit for each slot of the sketch: whether it counts two nodes or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taken, times = np.unique(_slots(batch.column(0), slots), return_counts=True)
            taken = np.repeat(taken, np.minimum(times, 2))
            parts = taken // _PART
            firsts = np.flatnonzero(np.diff(parts, prepend=-1))
            ends = np.append(firsts[1:], len(taken))
            yield pa.RecordBatch.from_arrays([
                pa.array(parts[firsts]), pa.array([(taken[a:b] % _PART).astype("<u4").tobytes() for a, b in zip(firsts, ends)], pa.binary())],
                names=["part", "taken"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_PART, np.uint8)
        for batch in batches:
            for taken in batch.column("taken"):
                one, times = np.unique(np.frombuffer(taken.as_buffer(), "<u4"), return_counts=True)
                counts[one] = np.minimum(counts[one] + times, 2)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(counts > 1).tobytes()])], names=["part", "bits"])

    bits = np.zeros(max(2 * slots, _PART) // 8, np.uint8)
    parts = nodes.select("node").mapInArrow(count, "part long, taken binary").groupBy("part").applyInArrow(merge, "part long, bits binary")
    for row in parts.collect():  # the sketch, of bounded size
        start = row["part"] * _PART // 8
        bits[start:start + _PART // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def may_be_shared(nodes: DataFrame, max_slots: int = MAX_SLOTS):
    """A function of a digest column: whether the sketch counts two conversations or more for a node."""
    slots = min(max_slots, 1 << (8 * nodes.count()).bit_length())
    sketch = nodes.sparkSession.sparkContext.broadcast(crowded_slots(nodes, slots))

    @F.arrow_udf(returnType="boolean")
    def shared(digests: pa.Array) -> pa.Array:
        at = _slots(digests, slots)
        return pa.array((sketch.value[at >> 3] >> (7 - (at & 7)) & 1).all(axis=1))

    return shared


# --- the trie -------------------------------------------------------------------------


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the texts of each node, joined with commas; rows are sorted by node."""
    rows = ((n, t) for batch in batches for n, t in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()))
    for node, texts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(texts)[1].encode())
        for _, text in texts:
            digest.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["end_node", "ends_sha256"])


def _ends(shared: DataFrame) -> DataFrame:
    """For each node where conversations end: the SHA-256 of their ids, ascending and joined with commas.

    A conversation ends once, so a range of ids bounds what is joined at a time.
    """
    ids = (shared.where("last").groupBy("node", F.floor(F.col("conv_id") / _ID_RANGE).alias("range"))
           .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))
    ordered = ids.repartition("node").sortWithinPartitions("node", "range").select("node", "ids")
    return ordered.mapInArrow(_joined_digests, "end_node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, max_slots: int = MAX_SLOTS) -> DataFrame:
    """One row a node of the trie of ``turns`` (``conv_id``, ``position``, ``role``, ``text``).

    A node is named by ``conv_id``, the least of the conversations that pass it, and ``depth``, its
    turns. Further columns: ``parent_conv_id``; ``n_convs``, the conversations that pass it; ``n_children``;
    ``n_leaves``, the nodes without children from here on; ``saved_tokens``, the characters saved from here on by
    handling each node's last turn once; ``ends_sha256``, a digest of the ids of the conversations that end here.

    ``conversations`` may list further ids (``conv_id``), for conversations without turns. A null role or text counts as empty.
    Turns with equal positions go by content; turns without a conversation id are left out. No conversations give no
    nodes. Other columns are ignored.
    """
    nodes = conversation_nodes(turns)
    root = nodes.where("depth = 1").select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        root = root.unionByName(silent.join(root, "conv_id", "left_anti").withColumn("last", F.lit(True)))
    root = root.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"),
                       F.lit(0).cast("long").alias("cost"), "last")
    shared = may_be_shared(nodes, max_slots)
    checked = nodes.withColumns({"_shared": shared("node"), "_below_shared": shared("parent") | (F.col("depth") == 1)})
    alone = checked.where("NOT _shared AND NOT _below_shared")
    rest = materialize(checked.where("_shared OR _below_shared").select(*nodes.columns).unionByName(root), "shared_nodes")

    counted = (rest.groupBy("node").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("first_conv"), F.count_if("last").alias("n_ends"))
               .where("n_convs > 1"))
    known = join_split(rest.drop("parent"), counted, "node", "left").withColumns({
        "n_convs": F.coalesce("n_convs", F.lit(1)), "first_conv": F.coalesce("first_conv", "conv_id")})
    # Each node counts once for all above it: on the path of its first conversation. Where a conversation
    # goes on alone, the rest of its path has one leaf and saves nothing.
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    through = upward.rowsBetween(Window.unboundedPreceding, 0)
    first = F.col("first_conv") == F.col("conv_id")
    parent_convs, is_shared = F.lead("n_convs").over(upward), F.col("n_convs") > 1
    leaf = F.when(is_shared, first & (F.col("n_ends") == F.col("n_convs"))).otherwise(parent_convs.isNull() | (parent_convs > 1))
    placed = known.withColumns({
        "leaf": leaf.cast("long"), "saved": F.when(first, (F.col("n_convs") - 1) * F.col("cost")).otherwise(0),
        "child": F.coalesce(F.lag(first).over(upward), F.lit(False)).cast("long"),
        "parent_conv_id": F.when(F.col("depth") > 0, F.when(F.lead("depth").over(upward) == F.col("depth") - 1,
                                                            F.lead("first_conv").over(upward)).otherwise(F.col("conv_id")))})
    placed = materialize(placed.withColumns({"leaves": F.sum("leaf").over(through), "saved_below": F.sum("saved").over(through)})
                         .drop("leaf", "saved", "first_conv", "n_ends", "cost"), "placed_nodes")

    many = placed.where("n_convs > 1")
    totals = many.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent_conv_id").alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved_below").alias("saved_tokens"))
    totals = totals.join(_ends(many), F.col("node") == F.col("end_node"), "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256)))

    def single(rows: DataFrame, parent: Column) -> DataFrame:
        one = F.lit(1).cast("long")
        return rows.select("conv_id", "depth", parent.alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), 0).otherwise(one).alias("n_children"),
                           one.alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
                           F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(_EMPTY_SHA256).alias("ends_sha256"))

    singles = single(placed.where("n_convs = 1"), F.col("parent_conv_id")).unionByName(single(alone, F.col("conv_id")))
    return totals.select(*singles.columns).unionByName(singles)
