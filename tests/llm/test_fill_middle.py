import hashlib
import re

import pytest

from sluice.llm.fill_middle import fill_in_middle, restored_text

from tests.llm.words import ODD, text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def by_hand(doc_id, whole, by_characters=False):
    """The form, cut and output of one text, from its characters."""
    whole = whole or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = list(whole) if by_characters else TOKEN.findall(whole)
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    if not whole or any(m in whole for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, whole
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("by_characters", [False, True])
def test_cuts_equal_a_plain_reading_and_texts_come_back(documents, by_characters):
    texts = [*ODD, " é 漢字 𝔘𝔫𝔦 ", "tail  \n", "   ", "a<P>b", "ends in <", "<S", "P> starts", "𝔘" * 5000, "word " * 30_000]
    rows = [(i, t) for i, t in enumerate(texts * 8)] + [(1000 + i, text(i, 1 + i % 40)) for i in range(60)]
    rows += [(5, "repeated é row"), (5, "repeated é row"), (None, "no id at all")]
    made = fill_in_middle(documents(*rows), by_characters=by_characters)
    found = made.select("doc_id", "shard", "units", "form", "prefix_chars", "middle_chars", "output",
                        restored_text(made.output, made.form).alias("restored")).collect()
    expected = sorted((str(i), *map(str, by_hand(i, t, by_characters)), t or "") for i, t in rows)
    assert sorted((str(r.doc_id), *map(str, r[2:7]), r.restored) for r in found) == expected
    assert {r.form for r in found} == {"plain", "psm", "spm"} and {r.shard for r in found} == {"old"}


def test_empty_table_clashing_columns_and_markers(spark, documents):
    assert fill_in_middle(documents((1, "a")).limit(0)).count() == 0
    clash = spark.createDataFrame([(1, "a b", "mine", "mine")], "doc_id long, text string, form string, output string")
    row = fill_in_middle(clash, percent=100).first()
    assert row.form in ("psm", "spm") and row.output.count("<") == 3 and row.text == "a b"
    with pytest.raises(ValueError):
        fill_in_middle(documents((1, "a")), markers=("<P>", "<S>", "<P>"))
