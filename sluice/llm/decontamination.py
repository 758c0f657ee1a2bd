"""Find benchmark items inside documents: a prefix-filtered containment join.

A window is a run of consecutive words of an item. A document contains it if it contains
all its shingles (shorter word runs) side by side. Shingles are ordered by how often they
occur in the corpus, and a window needs only its rarest one to be joined: where that one
is missing, the window is missing. Each match fixes where the window would start in the document;
the window's other shingles are then looked up at their places, which confirms it exactly.

Only shingles that some item has ever leave the scan, so neither texts nor word lists are
shuffled to find matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.common import materialize, packed, read_table, same, unpacked, word_count

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What parts words: all ASCII characters but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z alone. ``lower`` does just that, and faster, where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text; there may be an empty one before the first and after the last."""
    return F.split(ascii_lower(text), BETWEEN + "+")


def shingles(df: DataFrame, words: str, size: int, *keep: str) -> DataFrame:
    """One row for each run of ``size`` words: ``keep``, its ``position`` and its hash."""
    runs = [F.slice(F.col(words), F.lit(i + 1), F.greatest(F.size(words) - size + 1, F.lit(0))).alias(f"w{i}") for i in range(size)]
    rows = df.select(*keep, F.posexplode(F.arrays_zip(*runs)).alias("position", "run"))
    return rows.select(*keep, "position", F.xxhash64(*[F.col(f"run.w{i}") for i in range(size)]).alias("shingle"))


def item_windows(items: DataFrame, window: int, shingle: int) -> DataFrame:
    """Distinct windows of the items with their length, shingle size and the ids of their items."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), F.array_remove(words_of(F.col("text")), "").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("words", s, window))).alias("words"))
    return (windows.groupBy("words").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("words").alias("window"), "words", "items", F.size("words").alias("length"),
                    F.least(F.size("words"), F.lit(shingle)).alias("shingle_size")))


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 3) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a window found), ``n_items`` and ``items`` (sorted ids) and ``contaminated``.

    Items of fewer words than ``window`` are one window; null or wordless items and texts have
    none. Items that share an id count once, and an item without an id marks words but isn't listed.
    Columns of ``docs`` named like an added column are replaced.
    """
    windows = materialize(item_windows(items, window, shingle), "item-windows")
    sizes = [r[0] for r in windows.select("shingle_size").distinct().collect()]  # `shingle` values at most
    rows = docs.select(packed(docs).alias("doc"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"), "text")

    found, parts = [], []
    tokens = rows.select("id", "hash", words_of(F.col("text")).alias("words"))
    for size in sizes:
        part = materialize(shingles(windows.where(F.col("shingle_size") == size), "words", size, "window", "length"), "item-shingles")
        parts.append(part)
        known = part.select(F.col("shingle").alias("known")).distinct()
        found.append(shingles(tokens, "words", size, "id", "hash").join(known, F.col("shingle") == F.col("known")).drop("known"))
    if not sizes:
        return _with_hits(rows, None)
    # Repeated documents give the same rows; one of each is enough.
    found = materialize(reduce(DataFrame.unionAll, found), "shared-shingles")
    parts = reduce(DataFrame.unionAll, parts)

    frequency = found.groupBy("shingle").agg(F.count("*").alias("frequency"))
    ranked = parts.join(frequency, "shingle", "left").groupBy("window", "length").agg(
        F.min(F.struct("frequency", "position", "shingle")).alias("rarest"), F.count("*").alias("shingles"),
        F.count("frequency").alias("present"))
    prefixes = ranked.where(F.col("shingles") == F.col("present")).select(
        "window", "length", "shingles", F.col("rarest.position").alias("offset"), F.col("rarest.shingle").alias("shingle"))
    candidates = (found.join(prefixes, "shingle").where(F.col("position") >= F.col("offset"))
                  .select("id", "hash", "window", "length", "shingles", (F.col("position") - F.col("offset")).alias("start")).distinct())
    wanted = candidates.join(parts.select("window", "position", "shingle"), "window").select(
        "id", "hash", "window", "length", "shingles", "start", (F.col("start") + F.col("position")).alias("position"), "shingle")
    there = found.distinct().withColumnsRenamed({"id": "id_f", "hash": "hash_f", "position": "position_f", "shingle": "shingle_f"})
    hits = (wanted.join(there, same(F.col("id"), F.col("id_f")) & (F.col("hash") == F.col("hash_f"))
                        & (F.col("position") == F.col("position_f")) & (F.col("shingle") == F.col("shingle_f")))
            .groupBy("id", "hash", "window", "length", "start").agg((F.count("*") == F.first("shingles")).alias("whole"))
            .where("whole"))

    earlier = Window.partitionBy("id", "hash").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    fresh = F.greatest(end - F.greatest(F.col("start"), F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0))
    marked = (hits.withColumn("fresh", fresh).groupBy("id", "hash", "window").agg(F.sum("fresh").alias("fresh"))
              .join(windows.select("window", "items"), "window")
              .groupBy("id", "hash").agg(F.sum("fresh").alias("n_hit"),
                                         F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
              .withColumnsRenamed({"id": "id_m", "hash": "hash_m"}))
    return _with_hits(rows, marked)


def _with_hits(rows: DataFrame, marked: DataFrame | None) -> DataFrame:
    rows = rows.withColumn("n_words", word_count(F.col("text"), BETWEEN)).drop("text")
    if marked is None:
        rows = rows.withColumns({"n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>")})
    else:
        rows = rows.join(marked, same(F.col("id"), F.col("id_m")) & (F.col("hash") == F.col("hash_m")), "left").withColumns({
            "n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", F.array().cast("array<string>"))})
    rows = rows.withColumns({"n_items": F.size("items").cast("long"), "contaminated": F.col("n_hit") > 0})
    return rows.select(*unpacked(rows, "doc", "n_words", "n_hit", "n_items", "items", "contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_items(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
