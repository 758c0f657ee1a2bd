"""Quality rules whose thresholds follow each language and source.

Fixed rules catch very short and very repetitive texts. Everything else is judged against
the documents of the same language and source: mergeable quantile sketches (KLL) of
each measure give its quartiles, and a document far outside them is dropped. Quartiles of
a group are averaged with its language's, and those with the whole corpus's, weighted by documents:
the fewer a group has, the more it is judged like its language, without a size at which that changes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import map_texts, materialize, packed, read_table, same, unpacked
from sluice.llm.tokens import IS_SPACE, Texts, window_hashes

REPEAT_WINDOW = 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTED = ~IS_SPACE & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of characters in words

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

#: Measures judged by their group's quartiles: expression, least distance of the quartiles, and whether
#: low values are also out of line. The added constants keep single marks in short texts harmless.
MEASURES = {
    "symbol_share": ("n_symbols / (word_chars + 100)", 0.005, False),
    "duplicate_lines": ("n_dup_lines / (n_words + 100)", 0.01, False),
    "word_length": ("(word_chars + 100) / (n_words + 20)", 0.3, True),
}


def repeated_words(hashes: np.ndarray, size: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``size`` words that occur more than once."""
    windows = window_hashes(hashes, size)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    equal = windows[order][1:] == windows[order][:-1]
    if not equal.any():
        return 0
    edge = np.zeros(len(hashes) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][equal], order[:-1][equal]]))
    edge[starts] += 1
    edge[starts + size] -= 1
    return int((np.cumsum(edge) > 0).sum())


def text_counts(texts: list[bytes]) -> list[np.ndarray]:
    words = Texts(texts)
    out = np.zeros((5, len(texts)), np.int64)
    out[0] = words.sizes()
    for i, text in enumerate(texts):
        data = np.frombuffer(text, np.uint8)
        out[1, i] = np.count_nonzero(_COUNTED[data])
        out[2, i] = np.count_nonzero(_SYMBOL[data])
        lines = [line for line in text.split(b"\n") if line and not line.isspace()]
        out[3, i] = len(lines) - len(set(lines))
        out[4, i] = repeated_words(words.hashes[words.bounds[i]:words.bounds[i + 1]])
    return list(out)


def _quartiles() -> Column:
    return F.struct(*[F.kll_sketch_get_quantile_double(f"{name}_sketch", F.lit(q)).alias(f"{name}_{side}")
                      for name in MEASURES for side, q in (("low", 0.25), ("high", 0.75))])


def _fences(reach: float, prior: int) -> list[Column]:
    """Lowest and highest value in line, per measure, from the quartiles of the source (``_s``), language (``_l``) and corpus (``_o``)."""
    def averaged(quartile: str) -> Column:
        value = F.col(f"quartiles_o.{quartile}")
        for level in ("l", "s"):
            value = (F.col(f"documents_{level}") * F.col(f"quartiles_{level}.{quartile}") + prior * value) / (F.col(f"documents_{level}") + prior)
        return value

    columns = []
    for name, (_, least, both) in MEASURES.items():
        low, high = averaged(f"{name}_low"), averaged(f"{name}_high")
        width = F.greatest(high - low, F.lit(least)) * reach
        columns += [(low - width if both else F.lit(float("-inf"))).alias(f"{name}_low"), (high + width).alias(f"{name}_high")]
    return columns


def adaptive_rules(counted: DataFrame, reach: float = 4.0, prior_documents: int = 200, min_words: int = 20,
                   max_repeat_percent: int = 30) -> DataFrame:
    """``counted`` (documents with their counts, ``lang`` and ``source``) with ``base_failed`` and ``kept``.

    A language's quartiles count as ``prior_documents`` more documents of each of its sources, and the corpus's of each language.
    Quartiles leave out documents that fail the fixed rules. Null languages and sources are groups of their own.
    A corpus without any passing document keeps none.
    """
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counted = counted.withColumns({"base_failed": base_failed, **{m: F.expr(e) for m, (e, _, _) in MEASURES.items()}})
    sketches = [F.kll_sketch_agg_double(m).alias(f"{m}_sketch") for m in MEASURES]
    merge = [F.kll_merge_agg_double(f"{m}_sketch").alias(f"{m}_sketch") for m in MEASURES]
    by_source = materialize(counted.where(~F.col("base_failed")).groupBy("lang", "source")
                            .agg(F.count("*").alias("documents"), *sketches), "quality-sketches")
    documents = F.sum("documents").alias("documents")
    by_lang = by_source.groupBy("lang").agg(documents, *merge)
    overall = by_source.agg(documents, *merge).where(F.col("documents") > 0)

    def named(df, suffix, *keys):
        return df.select(*[F.col(k).alias(f"{k}_{suffix}") for k in keys], F.col("documents").alias(f"documents_{suffix}"),
                         _quartiles().alias(f"quartiles_{suffix}"))

    source, lang, every = named(by_source, "s", "lang", "source"), named(by_lang, "l", "lang"), named(overall, "o")
    # One row per language and source, and one for the corpus, so the counted documents are joined to small tables.
    groups = (source.join(lang, same(F.col("lang_s"), F.col("lang_l")), "left").join(F.broadcast(every), how="left")
              .select("lang_s", "source_s", F.struct(*_fences(reach, prior_documents)).alias("fences")))
    judged = counted.join(groups, same(F.col("lang"), F.col("lang_s")) & same(F.col("source"), F.col("source_s")), "left")
    in_line = F.lit(True)
    for m in MEASURES:
        in_line &= F.col(m).between(F.col(f"fences.{m}_low"), F.col(f"fences.{m}_high"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(in_line, F.lit(False))).drop(
        "lang_s", "source_s", "fences", *MEASURES)


def filter_by_rules(docs: DataFrame, keep_text: bool = True, **settings) -> DataFrame:
    """``docs`` with its counts, ``base_failed`` and ``kept``.

    Null texts count as empty and fail. Columns of ``docs`` named like an added column are replaced.
    """
    kept = docs.select(*[f"`{c}`" for c in docs.columns if keep_text or c != "text"])
    rows = docs.select(packed(kept).alias("doc"), "lang", "source", "text")
    counted = materialize(map_texts(rows, F.col("text"), text_counts, COUNTS), "text-counts")
    judged = adaptive_rules(counted, **settings)
    added = [c for c in judged.columns if c not in ("doc", "lang", "source")]
    return judged.select(*unpacked(judged, "doc", *added))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts behind the quality rules and the verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    return filter_by_rules(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
