"""Fill-in-the-middle examples: texts cut in three and reordered around markers.

A model that learns to fill gaps reads a text's prefix and suffix before its middle. Each
document is cut at two drawn places and written in one of three forms:

* ``plain``: the text as it is;
* ``psm``: prefix, suffix, middle;
* ``spm``: suffix, prefix, middle.

Texts stay UTF-8 bytes. To turn counts of characters into bytes and back, only the characters
of several bytes are listed, with the bytes that they take beyond one; between them, both
counts run alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.common import packed, read_table, unpacked, utf8
from sluice.llm.tokens import IS_SPACE

#: What stands before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")

CUTS = "units long, prefix_end int, middle_end int, prefix_chars long, middle_chars long"


class CharacterIndex:
    """Converts between character and byte positions of a UTF-8 text, given as an array of bytes."""

    def __init__(self, data: np.ndarray):
        self.bytes_at = np.flatnonzero(data >= 0xC0)
        first = data[self.bytes_at]
        self.excess = np.concatenate([[0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))])
        self.characters_at = self.bytes_at - self.excess[:-1]
        self.characters = len(data) - int(self.excess[-1])

    def to_characters(self, at):
        return at - self.excess[np.searchsorted(self.bytes_at, at)]

    def to_bytes(self, at):
        return at + self.excess[np.searchsorted(self.characters_at, at)]


def token_ends(data: np.ndarray) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or the white space at the end."""
    if not len(data):
        return np.zeros(0, np.int64)
    space = IS_SPACE[data]
    return np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(data))


def cut_text(text: bytes, first: int, second: int, by_characters: bool = False) -> tuple[int, int, int, int, int]:
    """The units of a text, where its prefix and middle end in bytes, and their characters.

    The cuts fall after ``first`` and ``second`` units, modulo one more than there are, the smaller first.
    """
    data = np.frombuffer(text, np.uint8)
    index = CharacterIndex(data)
    ends = None if by_characters else token_ends(data)
    units = index.characters if by_characters else len(ends)
    after = np.sort([first % (units + 1), second % (units + 1)])
    at = index.to_bytes(after) if by_characters else np.append(0, ends)[after]
    characters = index.to_characters(at)
    return units, int(at[0]), int(at[1]), int(characters[0]), int(characters[1] - characters[0])


def _cuts(text: Column, first: Column, second: Column, by_characters: bool) -> Column:
    @F.arrow_udf(returnType=CUTS)
    def cuts(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = [cut_text(t.as_buffer() or b"", a, b, by_characters)
                for t, a, b in zip(texts, firsts.to_pylist(), seconds.to_pylist())]
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["units", "prefix_end", "middle_end", "prefix_chars", "middle_chars"])

    return cuts(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80,
                   by_characters: bool = False, markers: tuple[str, str, str] = MARKERS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` of the documents are reordered, ``spm_percent`` of these with the suffix first.
    Cuts fall between tokens, or with ``by_characters`` between any two characters. All draws come
    from the seed and the id, so a rerun agrees and repeated rows come out alike.

    A null text counts as empty and an empty text stays plain, as does one that holds a marker; plain texts
    have null ``prefix_chars`` and ``middle_chars``. A null id is drawn for like an empty one.
    Columns of ``docs`` named like an added column are replaced.
    """
    first = markers[0][:1]
    if not all(m and m[0] == first and first not in m[1:] for m in markers) or len(set(markers)) < 3:
        # Else a marker could be found across the seam of a text and another marker.
        raise ValueError("markers must differ, and start with one character that they hold only there")
    doc_id, text = F.col(f"`{id_column}`"), utf8(F.col(f"`{text_column}`"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long")

    rows = docs.select(packed(docs).alias("doc"), text.alias("bytes"), *[draw(i).alias(f"draw{i}") for i in range(4)])
    rows = rows.withColumn("cut", _cuts(F.col("bytes"), F.col("draw0"), F.col("draw1"), by_characters))
    whole = F.col("bytes")
    has_marker = F.lit(False)
    for marker in markers:
        has_marker = has_marker | whole.contains(F.lit(marker.encode()))
    plain = (F.octet_length(whole) == 0) | has_marker | (F.col("draw2") % 100 >= percent)
    rows = rows.withColumn("form", F.when(plain, "plain").when(F.col("draw3") % 100 < spm_percent, "spm").otherwise("psm"))
    before, suffix, middle = (F.lit(m.encode()) for m in markers)
    a, b = F.col("cut.prefix_end"), F.col("cut.middle_end")
    parts = (before, F.substring(whole, F.lit(1), a)), (suffix, F.substring(whole, b + 1, F.octet_length(whole) - b))
    last = (middle, F.substring(whole, a + 1, b - a))
    output = (F.when(F.col("form") == "plain", whole).when(F.col("form") == "psm", F.concat(*parts[0], *parts[1], *last))
              .otherwise(F.concat(*parts[1], *parts[0], *last)))
    reordered = F.col("form") != "plain"
    out = rows.select("doc", F.col("cut.units").alias("units"), "form",
                      F.when(reordered, F.col("cut.prefix_chars")).alias("prefix_chars"),
                      F.when(reordered, F.col("cut.middle_chars")).alias("middle_chars"),
                      output.cast("string").alias("output"))
    return out.select(*unpacked(out, "doc", "units", "form", "prefix_chars", "middle_chars", "output"))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    prefix, suffix, middle = markers
    outer = F.substring_index(output, middle, 1)

    def parts(first: str, second: str) -> tuple[Column, Column]:
        opening = F.substring_index(outer, second, 1)
        return F.substring(opening, F.lit(len(first) + 1), F.char_length(opening)), F.substring_index(outer, second, -1)

    last = F.substring_index(output, middle, -1)
    before, after = parts(prefix, suffix)
    after_first, before_last = parts(suffix, prefix)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(before, last, after))
            .otherwise(F.concat(before_last, last, after_first)))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its tokens, its form, the cut in characters, and digests of the written and the rebuilt text."""
    made = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
