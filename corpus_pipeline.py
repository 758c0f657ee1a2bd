"""From raw documents to training shards, one table a stage.

Each stage is a function of (session, documents, folder of the other tables) and works on
what the one before it kept. All but the last return the columns of the documents, each with the values it had:
columns that happen to be named like one that an operator adds are kept apart while it works.

Nulls: a null text has no words, so the quality model judges it like an empty one, it is near no other document,
and the mix, which counts words, never takes it. Repeated rows share the verdict on their id. A stage of no documents has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import materialize, read_table, rows_with, same
from sluice.llm.decontamination import find_items
from sluice.llm.mixing import mix_sources
from sluice.llm.near_duplicates import find_near_duplicates
from sluice.llm.quality import score_quality, train_quality_model
from sluice.llm.sharding import shard_by_bytes

#: The columns that operators read; they change none of them.
READ = ("doc_id", "text", "source")


def apart(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no operator reads packed into one."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*[c for c in docs.columns if c in READ], F.struct(*others, F.lit(None).alias("_")).alias("_own"))


def original(rows: DataFrame, docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, from rows made of ``apart(docs)``."""
    return [F.col(c) if c in READ else F.col(f"_own.`{c}`").alias(c) for c in docs.columns]


def with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose id is among the ``doc_id`` of ``kept``; up to two million ids are sent to the documents."""
    ids = kept.select(F.col("doc_id").alias("_kept_id")).distinct()
    return rows_with(docs, ids, same(F.col("doc_id"), F.col("_kept_id")))


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    rows = score_quality(apart(docs), model).where("predicted = 1")
    return rows.select(*original(rows, docs))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group (80% of the shingles of five words alike)."""
    found = materialize(find_near_duplicates(docs.select("doc_id", "text"), keep_text=False, shingle_words=5).where("kept"), "kept-ids")
    return with_ids(docs, found)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item's text."""
    rows = find_items(apart(docs), read_table(spark, folder, "benchmark")).where("NOT contaminated")
    return rows.select(*original(rows, docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take whole documents of each source, some repeatedly, until its share of the mix is full."""
    rows = mix_sources(apart(docs)).where("whole_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "whole_copies")))
    return rows.select(*original(rows, docs))


def training_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there."""
    return shard_by_bytes(docs, shards=40)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark_text),
    ("source mix", mixed_sources),
    ("shards", training_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "stage")
    return docs
