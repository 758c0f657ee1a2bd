"""Near-duplicate documents: MinHash signatures joined through an inverted index.

A document is the set of its word shingles. Hash functions over that set each have a least value; two
sets agree in one as often as their similarity says. Two such values make a coordinate of the signature: common shingles
alone then seldom bring unlike documents together, however large the corpus, while similar documents
still collide in at least ``MATCHES`` of the ``COORDINATES``.

Documents are posted under their coordinate values. Documents with enough collisions must
already meet among the rarest values of each, so values that only one document has are
skipped, and of the rest each document is posted under a prefix, rarest first. Members
of a posting list are compared with its most central document. Those that this leaves outside the list's
largest group meet the rest through a prefix-filtered join of the full sets, which finds
every similar pair. Pairs with enough equal coordinates are confirmed on the full sets.

Documents with equal sets are one node from the start. With 64-bit set hashes, a wrong merge
is expected about once in four billion distinct sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.blocks import answer, ask, pack_blocks, pack_sorted, part_bits, part_bounds, unpack_sorted
from sluice.llm.common import join_split, map_texts, materialize, packed, read_table, rows_with, same, unpacked
from sluice.llm.components import connected_components
from sluice.llm.tokens import Texts, groups_of, mix, powers, window_hashes

COORDINATES = 32
#: A pair at a similarity of 0.8 has fewer equal coordinates than this with a chance below 1 in a million.
MATCHES = 8
LEAST_PERCENT = 80
#: Compressed text in a block that counts its shingles, and the plain text turned into sets at once.
COUNT_BYTES, SET_BYTES = 2 << 20, 1 << 20
#: Shingles are counted by these bits of their hashes. Two that agree there only seem more common, which costs time, not pairs.
COUNTED_BITS = np.uint64(0xFFFFFFFFFFFF0000)

_FACTORS = mix(powers(0xD1342543DE82EF95, 2 * COORDINATES)) | np.uint64(1)
_SHIFTS = mix(_FACTORS)


def shingle_sets(texts: list[bytes], length: int = 2) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles of ``length`` words; fewer words are one shingle."""
    words = Texts(texts, lower=True)
    windows = window_hashes(words.hashes, length)
    return [np.unique(windows[start:end - length + 1]) if end - start >= length else window_hashes(words.hashes[start:end], max(end - start, 1))
            for start, end in zip(words.bounds[:-1], words.bounds[1:])]


def signature(shingles: np.ndarray, step: int = 4096) -> np.ndarray:
    least = np.full(2 * COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), step):
        values = shingles[None, at:at + step] * _FACTORS[:, None] + _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return mix(least[::2] * _FACTORS[::2] + mix(least[1::2]))


def _describe(texts: list[bytes], length: int) -> list:
    """Node, set size and signature; a text without words has no node."""
    sets = shingle_sets(texts, length)
    nodes = [int((np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s))).astype(np.int64)) if len(s) else None for s in sets]
    signatures = [signature(s).view(np.int64) for s in sets if len(s)]
    offsets = np.concatenate([[0], np.cumsum([COORDINATES * bool(len(s)) for s in sets])]).astype(np.int32)
    values = np.concatenate(signatures) if signatures else np.zeros(0, np.int64)
    return [nodes, [len(s) for s in sets], pa.ListArray.from_arrays(offsets, values)]


def _with_bodies(texts: list[bytes], length: int) -> list:
    """As ``_describe``, and the compressed text."""
    packer = zstandard.ZstdCompressor(level=3)
    return [*_describe(texts, length), [packer.compress(t) for t in texts]]


def _similar(pairs: DataFrame, bodies: DataFrame, length: int) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes that have enough equal coordinates and are similar on their full sets."""
    pairs = materialize(pairs, "pairs")
    ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    bodies = rows_with(bodies, ends, "node")
    for side in ("a", "b"):
        body = bodies.select("node", F.col("signature").alias(f"signature_{side}"), F.col("body").alias(f"body_{side}"))
        pairs = join_split(pairs, body.withColumnRenamed("node", side), side)
    pairs = pairs.where(F.size(F.array_intersect("signature_a", "signature_b")) >= MATCHES)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sides = [part.column(s).to_pylist() for s in ("a", "b")]
                bodies_ = dict(zip(sides[0] + sides[1], part.column("body_a").to_pylist() + part.column("body_b").to_pylist()))
                sets = {n: shingle_sets([unpacker.decompress(b)], length)[0] for n, b in bodies_.items()}
                alike = []
                for x, y in zip(*sides):
                    common = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                    alike.append(100 * common >= LEAST_PERCENT * (len(sets[x]) + len(sets[y]) - common))
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return pairs.select("a", "b", "body_a", "body_b").mapInArrow(confirm, "a long, b long")


def _postings(nodes: DataFrame) -> DataFrame:
    """``value``, ``node``, set size ``n`` and ``weight`` (how common the node's values are) of the prefixes."""
    posted = nodes.select("node", "n", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("frequency")).where("frequency > 1")
    per_node = join_split(posted, shared, "value").groupBy("node", "n").agg(
        F.sort_array(F.collect_list(F.struct("frequency", "value"))).alias("values"), F.sum(F.log("frequency")).alias("weight"))
    prefix = F.slice("values", F.lit(1), F.size("values") - MATCHES + 1)
    per_node = per_node.where(F.size("values") >= MATCHES).select("node", "n", "weight", F.explode(prefix.getField("value")).alias("value"))
    return per_node


def _mixed(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """The postings of values whose documents are in several groups, with their ``component`` and the list's ``largest``."""
    grouped = materialize(postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "postings")
    largest = (grouped.groupBy("value", "component").agg(F.count("*").alias("members")).groupBy("value")
               .agg(F.max(F.struct("members", "component")).getField("component").alias("largest"), F.count("*").alias("components")).where("components > 1"))
    return materialize(join_split(grouped, largest, "value"), "mixed-postings")


def _pair(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _near_size(n: str, m: str):
    return 100 * F.least(n, m) >= LEAST_PERCENT * F.greatest(n, m)


def _rarest_shared(texts: DataFrame, length: int) -> DataFrame:
    """Each row of ``texts`` (compressed) as ``doc``, with ``unshared`` (how many shingles no other text has) and ``prefix``.

    The prefix holds the rarest of the other shingles. What only one set has comes first in the order and is skipped; a
    fifth of the set is the longest prefix that counts. Blocks of texts exchange counts of their distinct shingles.
    """
    blocks = pack_blocks(texts, COUNT_BYTES)
    bits = part_bits(blocks) + 2  # sizes are those of compressed texts

    def count(texts: list[bytes]) -> tuple:
        unpacker, sizes = zstandard.ZstdDecompressor(), [zstandard.frame_content_size(t) for t in texts]
        sets = []
        for start, end in groups_of(sizes, SET_BYTES):
            sets += shingle_sets([unpacker.decompress(t) for t in texts[start:end]], length)
        return sets, *np.unique(np.concatenate(sets) & COUNTED_BITS, return_inverse=True, return_counts=True)

    def counts(texts: list[bytes], _) -> Iterator[tuple]:
        _, distinct, _, held = count(texts)
        bounds = part_bounds(distinct, bits)
        for part in np.flatnonzero(np.diff(bounds)):
            at = slice(bounds[part], bounds[part + 1])
            yield int(part), pack_sorted(distinct[at]), pack_sorted(np.cumsum(held[at]).astype(np.uint64))

    def add(table: pa.Table) -> pa.Table:
        shingles, held = [[unpack_sorted(v.as_buffer()) for v in table.column(c)] for c in ("shingles", "held")]
        distinct, index = np.unique(np.concatenate(shingles), return_inverse=True)
        totals = np.zeros(len(distinct), np.uint64)
        np.add.at(totals, index, np.concatenate([np.diff(h, prepend=np.uint64(0)) for h in held]))
        ends = np.cumsum([len(v) for v in shingles])[:-1]
        frequencies = [pack_sorted(np.cumsum(t, dtype=np.uint64)) for t in np.split(totals[index], ends)]
        return pa.table({"block": table.column("block"), "part": table.column("part"), "frequencies": pa.array(frequencies, pa.binary())})

    def choose(texts: list[bytes], answers: dict[int, tuple]) -> list:
        sets, distinct, index, _ = count(texts)
        bounds, frequencies = part_bounds(distinct, bits), np.zeros(len(distinct), np.uint64)
        for part, (packed_,) in answers.items():
            frequencies[bounds[part]:bounds[part + 1]] = np.diff(unpack_sorted(packed_), prepend=np.uint64(0))
        unshared, prefixes, at = [], [], 0
        for shingles in sets:
            frequency = frequencies[index[at:at + len(shingles)]]
            at += len(shingles)
            alone = int((frequency == 1).sum())
            rarest = np.argsort(frequency, kind="stable")[alone:max(alone, len(shingles) // 5 + 1)]
            unshared.append(alone)
            prefixes.append(shingles[rarest].view(np.int64))
        return [unshared, prefixes]

    asked = ask(blocks, counts, "part int, shingles binary, held binary")
    answers = asked.groupBy("part").applyInArrow(add, "block long, part int, frequencies binary")
    return answer(blocks, answers, choose, "unshared long, prefix array<bigint>")


def _prefix_pairs(mixed: DataFrame, bodies: DataFrame, length: int) -> DataFrame:
    """Every pair of nodes in different groups that may be similar, one of them outside its posting list's largest group.

    A prefix-filtered join of the full sets, rarest shingles first. Similar sets of ``n`` and ``m`` shingles share 4/9 of ``n + m`` or more,
    so after the first shared shingle each still has that many. Texts with many shingles of their own thus meet nobody.
    """
    members = mixed.groupBy("node").agg(F.first("n").alias("n"), F.first("component").alias("component"), F.max(F.col("component") != F.col("largest")).alias("outside"))
    members = members.withColumnRenamed("node", "member")
    texts = bodies.join(members, F.col("node") == F.col("member")).select("node", "n", "component", "outside", F.col("body").alias("text"))
    postings = _rarest_shared(texts, length).select("doc.*", "unshared", F.posexplode("prefix").alias("at", "token"))
    postings = materialize(postings.withColumn("left", F.col("n") - F.col("unshared") - F.col("at")).drop("unshared", "at"), "prefixes")

    smaller = postings.where("9 * left >= 8 * n").select(*[F.col(c).alias(f"{c}_s") for c in postings.columns])
    needed = 4 * (F.col("n") + F.col("n_s"))
    meets = ((F.col("token") == F.col("token_s")) & (F.col("component") != F.col("component_s"))
             & ((F.col("n") > F.col("n_s")) | ((F.col("n") == F.col("n_s")) & (F.col("node") > F.col("node_s"))))
             & (9 * F.col("left") >= needed) & (9 * F.col("left_s") >= needed))
    pairs = postings.where("outside").join(smaller, meets).unionAll(postings.where("NOT outside").join(smaller.where("outside_s"), meets))
    return pairs.select(*_pair("node", "node_s")).distinct()


def _links(nodes: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Links that connect every two similar nodes, directly or through others. ``texts`` has ``id`` and ``text``."""
    postings = materialize(_postings(nodes), "postings")
    involved = materialize(rows_with(nodes.select("node", "holder"), postings.select("node").distinct(), "node")
                           .withColumnsRenamed({"node": "node_i"}), "involved")
    # One holder's text stands for all copies. Its id may be repeated with other texts, so the node is checked again.
    held = rows_with(texts, involved.select(F.col("holder").alias("id_i")).distinct(), same(F.col("id"), F.col("id_i")))
    described = map_texts(held, F.col("text"), partial(_with_bodies, length=length), "node long, n long, signature array<long>, body binary")
    bodies = rows_with(described, involved, (F.col("node") == F.col("node_i")) & same(F.col("id"), F.col("holder")))
    bodies = materialize(bodies.groupBy("node").agg(F.first(F.struct("signature", "body")).alias("of")).select("node", "of.*"), "bodies")

    central = postings.groupBy("value").agg(F.max(F.struct("weight", "node", "n")).alias("centre"))
    pairs = join_split(postings, central, "value").where((F.col("node") != F.col("centre.node")) & _near_size("n", "centre.n"))
    links = materialize(_similar(pairs.select(*_pair("node", "centre.node")).distinct(), bodies, length), "links")
    groups = connected_components(links)
    mixed, links = _mixed(postings, groups), groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    if mixed.isEmpty():
        return links
    return links.unionAll(_similar(_prefix_pairs(mixed, bodies, length), bodies, length))


def find_near_duplicates(docs: DataFrame, keep_text: bool = True, shingle_words: int = 2) -> DataFrame:
    """``docs`` with ``n_shingles``, ``component_id`` (least ``doc_id`` linked to it, directly or not) and ``kept`` (it is that one).

    Texts without words, null ones too, have no shingles and stand alone. Repeated rows are copies of one another and share
    the verdict on their id. Null ids count only where a group has no other. Columns of ``docs`` named
    like an added column are replaced; without ``keep_text`` the text is left out. ``docs`` is read twice.
    """
    kept = docs if keep_text else docs.select(*[f"`{c}`" for c in docs.columns if c != "text"])
    rows = docs.select(packed(kept).alias("doc"), F.col("doc_id").alias("id"), "text")
    described = materialize(map_texts(rows, F.col("text"), partial(_describe, length=shingle_words), "node long, n long, signature array<long>"), "signatures")
    nodes = materialize(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("holder"), F.first("n").alias("n"), F.count("*").alias("copies"), F.first("signature").alias("signature")), "nodes")

    links = _links(nodes, docs.select(F.col("doc_id").alias("id"), "text"), shingle_words)
    groups = materialize(connected_components(links), "groups")
    named = nodes.select("node", "holder", "copies").join(groups, "node", "left").where("copies > 1 OR component IS NOT NULL")
    named = named.select("node", "holder", F.coalesce("component", "node").alias("component"))
    least = named.groupBy("component").agg(F.min("holder").alias("component_id"))
    out = join_split(described.drop("signature"), join_split(named, least, "component").select("node", "component_id"), "node", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "id")).withColumnRenamed("n", "n_shingles")
    out = out.withColumn("kept", same(F.col("id"), F.col("component_id")))
    return out.select(*unpacked(out, "doc", "n_shingles", "component_id", "kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, keep_text=False).select("doc_id", "n_shingles", "component_id", "kept")
