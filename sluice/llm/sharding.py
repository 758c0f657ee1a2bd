"""Contiguous shards of near-equal bytes, from global prefix sums of sizes.

Documents get a fixed order: hash buckets of the document id, and within a bucket
the id. Each bucket's bytes are added up first; the running total over buckets,
plus the running total within the bucket, is a document's place in the whole
corpus. Equal cuts of the total then give the shards. Only one row per bucket is
ever in a single task, and every bucket is a small, even part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import hash_bucket, packed, read_table, unpacked

#: Fixed cost of a document in a shard, beside its text.
ROW_BYTES = 16


def shard_by_bytes(docs: DataFrame, shards: int, buckets: int = 4096, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in each shard).

    A null text has size 16; null ids share a bucket spread by text. Repeated rows keep
    their own slots. An empty table gives an empty result. Columns of ``docs`` named
    like an added column are replaced.
    """
    text = F.col(f"`{text_column}`")
    crc = F.crc32(F.coalesce(text.cast("binary"), F.lit(b"")))
    doc_id = F.col(f"`{id_column}`")
    sized = docs.select(
        packed(docs).alias("doc"),
        (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES).alias("size"),
        crc.alias("crc"), doc_id.alias("id"),
        hash_bucket(buckets, doc_id, crc).alias("bucket"))

    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = (sized.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("bucket", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                       F.sum("bytes").over(whole).alias("all_bytes")))

    def placed(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("bucket").orderBy("id", "crc", "size")
        through = order.rowsBetween(Window.unboundedPreceding, 0)
        # At most `buckets` rows are broadcast.
        rows = (rows.withColumns({"through": F.sum("size").over(through), "number": F.row_number().over(order)})
                .join(F.broadcast(offsets), "bucket"))
        middle = F.col("bytes_before") + F.col("through") - F.col("size") / 2
        return rows.withColumns({
            "shard": F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"),
            "row": F.col("rows_before") + F.col("number") - 1})

    # At most `shards` rows are broadcast.
    firsts = placed(sized.drop("doc")).groupBy("shard").agg(F.min("row").alias("first_row"))
    out = placed(sized).join(F.broadcast(firsts), "shard").withColumn("slot", F.col("row") - F.col("first_row"))
    return out.select(*unpacked(out, "doc", "size", "shard", "slot"))


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """The shard and slot of every document, with its size and the CRC-32 of its text."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32"))
    rows = docs.select("doc_id", "text_crc32", "text")
    return shard_by_bytes(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
