"""Web pages to WARC archives and back.

Pages are range-partitioned and sorted by page id, with bounds taken from a hash sample
of the ids, so the same pages always give the same archives. Each task writes its range to
files under temporary names and starts a new file when the compressed size reaches the
target. Only files named in a task's committed manifest rows get their final
names; what a lost or repeated attempt wrote is never read.

Equal payloads are stored once: the page with the largest id holds the response and the
others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import materialize, read_table, same, utf8
from sluice.session import run_dir

DATE = "1970-01-01T00:00:00Z"
SUFFIX = ".warc.gz"
MANIFEST = "shard int, number int, temporary string, path string, records long, bytes long"
RECORD = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The store and the path in it, for any location that executors reach."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def gzip_members(stream, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The content of each member of a gzip stream, one at a time."""
    data = stream.read(chunk)
    while data:
        reader, parts = zlib.decompressobj(31), []
        while not reader.eof:
            if not data:
                raise ValueError("archive ends inside a record")
            parts.append(reader.decompress(data))
            data = reader.unused_data if reader.eof else stream.read(chunk)
        yield b"".join(parts)
        data = data or stream.read(chunk)


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_id(page_id, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}/{copy}')}>"


def warc_record(headers: list[tuple[str, object]], block: bytes) -> bytes:
    lines = [f"{k}: {re.sub(r'[\r\n]+', ' ', str(v))}" for k, v in headers if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return head.encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def page_record(page_id, url, payload: bytes, digest: bytes, refers_to, revisit: bool, copy: int) -> bytes:
    """A response with the page's payload, or a revisit that holds the HTTP header alone."""
    name = digest_text(digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id, name, copy)),
               ("WARC-Date", DATE), ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{name}"),
               ("WARC-Block-Digest", f"sha1:{digest_text(hashlib.sha1(block).digest())}"),
               ("Content-Type", "application/http; msgtype=response"), ("Page-ID", page_id)]
    if revisit:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                    ("WARC-Refers-To", record_id(refers_to, name, 0)), ("Refers-To-Page-ID", refers_to)]
    return warc_record(headers, block)


class _Archive:
    """One file being written under a temporary name."""

    def __init__(self, folder: str, shard: int, number: int):
        name = f"{shard:06d}-{number:05d}"
        self.row = [shard, number, f"{folder}/temporary/{name}-{uuid.uuid4().hex}{SUFFIX}", f"{folder}/{name}{SUFFIX}", 0, 0]
        store, path = file_system(self.row[2])
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.stream = store.open_output_stream(path, compression=None)
        self.write(gzip_member(warc_record([("WARC-Type", "warcinfo"), ("WARC-Record-ID", record_id("info", name, 0)),
                                            ("WARC-Date", DATE), ("WARC-Filename", name + SUFFIX),
                                            ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")))
        self.row[4] = 0

    def write(self, member: bytes) -> None:
        self.stream.write(member)
        self.row[4] += 1
        self.row[5] += len(member)

    def close(self) -> list:
        self.stream.close()
        return self.row


def _shards(pages: DataFrame, shard_bytes: int) -> tuple[int, np.ndarray]:
    """How many ranges, and the ids that part them, from a hash sample of about 100 ids a range."""
    total = pages.agg(F.count("*").alias("rows"), F.sum(F.octet_length("payload")).alias("bytes")).first()
    count = max(1, -(-(total["bytes"] or 0) // shard_bytes))
    every = max(1, total["rows"] // (count * 100))
    if count == 1:
        return 1, np.zeros(0, np.int64)
    ids = np.sort(np.array([r[0] for r in pages.where(F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0))
                            .select("page_id").collect()], np.int64))
    return count, ids[np.arange(1, count) * len(ids) // count] if len(ids) else ids


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 128 << 20, shard_bytes: int = 32 << 20,
                   least_payload: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``; return their manifest.

    Payloads of at least ``least_payload`` bytes are stored once. A null html is an empty payload and a null
    id sorts first; rows that repeat an id and its payload are revisits of their first. Without pages there is no archive.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), utf8("html").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    keys = pages.where(F.octet_length("payload") >= least_payload).select("page_id", "digest")
    holders = (keys.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("copies")).where("copies > 1")
               .select(F.col("digest").alias("digest_h"), F.xxhash64("digest").alias("part_h"), "holder"))
    # The second key gives the holders a shuffle of their own, so that a payload with very many copies can be split.
    revisits = (keys.join(holders, (F.col("digest") == F.col("digest_h")) & (F.xxhash64("digest") == F.col("part_h")))
                .where(~same(F.col("page_id"), F.col("holder"))).select("page_id", "digest", "holder"))

    count, bounds = _shards(pages, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        known = ids.notna().to_numpy()
        out = np.zeros(len(ids), np.int32)
        out[known] = np.searchsorted(bounds, ids[known].to_numpy(np.int64), side="right")
        return pd.Series(out)

    # A revisit's note sorts just before its page, so payloads move once and need no join.
    notes = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"),
                            "digest", "holder", F.lit(0).alias("kind"))
    rows = notes.unionByName(pages.select("*", F.lit(None).cast("long").alias("holder"), F.lit(1).alias("kind")))
    rows = (rows.withColumn("shard", shard_of("page_id")).repartitionById(count, F.col("shard"))
            .sortWithinPartitions("shard", "page_id", "digest", "kind", "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done, last, copy, holder = None, [], None, 0, None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("shard", "page_id", "digest", "kind", "url", "payload", "holder"))):
                shard, page_id, digest, kind, url, payload, noted = (v.as_py() for v in row)
                if (page_id, digest) != last:
                    last, copy, holder = (page_id, digest), 0, None
                if kind == 0:
                    holder = (noted,)
                    continue
                again = copy > 0 and len(payload) >= least_payload
                member = gzip_member(page_record(page_id, url, payload, digest, holder[0] if holder else page_id,
                                                 holder is not None or again, copy))
                copy += 1
                if archive is None or archive.row[0] != shard or archive.row[4] and archive.row[5] + len(member) > file_bytes:
                    if archive:
                        done.append(archive.close())
                    archive = _Archive(folder, shard, done[-1][1] + 1 if done and done[-1][0] == shard else 0)
                archive.write(member)
        if archive:
            done.append(archive.close())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), (
                pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                names=["shard", "number", "temporary", "path", "records", "bytes"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("path").to_pylist()):
                (store, source), (_, target) = file_system(old), file_system(new)
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else an earlier attempt has renamed it
                    store.move(source, target)
            yield batch

    written = materialize(rows.mapInArrow(write, MANIFEST), "archive-parts")
    return materialize(written.mapInArrow(publish, MANIFEST), "archive-manifest").drop("temporary")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per page record of the archives that ``manifest`` lists.

    Digests are checked against what was read. A revisit has no payload of its own; its size is that of the payload it refers to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                            ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, source = file_system(path)
                rows, held = [], 0
                with store.open_input_stream(source, compression=None) as stream:
                    for member in gzip_members(stream):
                        headers, block = parse_record(member)
                        if headers["WARC-Type"] == "warcinfo":
                            continue
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit, digest = headers["WARC-Type"] == "revisit", headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Block-Digest"] != "sha1:" + digest_text(hashlib.sha1(block).digest()) or (
                                not revisit and digest != digest_text(hashlib.sha1(payload).digest())):
                            raise ValueError(f"{path}: a record differs from its digest")
                        numbers = [int(headers[k]) if k in headers and headers[k] != "None" else None for k in ("Page-ID", "Refers-To-Page-ID")]
                        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((numbers[0], headers.get("WARC-Target-URI"), headers["WARC-Type"], digest, size, numbers[1],
                                     payload if with_payload and not revisit else None))
                        held += len(payload) if with_payload else 0
                        if len(rows) == 10_000 or held > 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    files = max(1, manifest.count())
    return manifest.select("path").repartition(files).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and return what they say about each page."""
    manifest = write_archives(read_table(spark, folder, "pages"), run_dir(spark, "archives"))
    return read_archives(manifest, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
