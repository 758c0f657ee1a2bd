"""Operators on whole texts against plain Python versions, on odd texts and repeats."""

import collections
import math
import re
import tracemalloc

import numpy as np
import pytest

from sluice.llm.context_mixing import FIRST_WEIGHTS, ORDERS, PRIOR, RATE, Spelling
from sluice.llm.decontamination import find_items
from sluice.llm.language_model import score_texts
from sluice.llm.repeated_spans import remove_repeated_spans
from sluice.llm.rules import filter_by_rules

from tests.llm.words import ODD, text

SHARED = text(99, 60)
ROWS = list(enumerate([*ODD, *(text(i, 80) for i in range(12)), f"{text(50, 20)} {SHARED} tail", f"head {SHARED}", f"{SHARED} {SHARED}",
                       text(3, 80), " ".join(["again"] * 90), "a b\n\na b\n \n \na b #$%"]))


def words(value):
    return (value or "").encode().split()


def test_repeated_spans(documents):
    count = collections.Counter(tuple(words(t)[i:i + 35]) for _, t in ROWS for i in range(len(words(t)) - 34))
    wanted = {}
    for i, t in ROWS:
        w, gone = words(t), set()
        for at in range(len(w) - 34):
            if count[tuple(w[at:at + 35])] > 1:
                gone |= set(range(at, at + 35))
        wanted[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_spans(documents(*ROWS)).collect()} == wanted


def test_benchmark_items(documents, spark):
    items = [("i1", SHARED), ("i2", "One"), ("i3", None), ("i4", "--"), ("i5", "AGAIN again"), ("i6", " ".join(SHARED.split()[5:16])), ("i1", "again, again")]
    lower = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = collections.defaultdict(set)
    for name, t in items:
        w = lower(t)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at:at + 10])].add(name)
    wanted = {}
    for i, t in ROWS:
        w, hit, names = lower(t), set(), set()
        for size in {len(k) for k in windows}:
            for at in range(len(w) - size + 1):
                if found := windows.get(tuple(w[at:at + size])):
                    hit |= set(range(at, at + size))
                    names |= found
        wanted[i] = (len(w), len(hit), sorted(names))
    found = find_items(documents(*ROWS), spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == wanted
    none = find_items(documents(*ROWS), spark.createDataFrame([], "item_id string, text string"))
    assert not none.where("contaminated").count() and none.count() == len(ROWS)


def test_word_counts_and_scores(documents):
    docs = documents(*ROWS).selectExpr("*", "doc_id % 5 <> 0 AS training")
    tokens = {i: [w.lower() for w in words(t)] + [b"\n"] for i, t in ROWS}
    count = collections.Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(count.values())
    for r in score_texts(docs).collect():
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(w in count for w in mine), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in mine))
        assert r.score < 0 and r.bits_per_byte > 0


def test_score_reads_across_words_and_learns_on_the_way(documents):
    rows = [(i, text(i, 30, 40)) for i in range(8)] + [(8, "w1 w2 w3 w4"), (9, "w4 w3 w2 w1"), (10, ""), (11, "w7 " * 60)]
    spaced = {i: "".join(w + " " for w in t.split()) + " " for i, t in rows}

    def contexts(t, at):
        return [(k, t[t.rfind(" ", 0, at) + 1:at] if k is None else (" " * 5 + t[:at])[at + 5 - k:]) for k in ORDERS]

    seen = collections.Counter((c, f"{ord(t[at]):08b}"[:bits]) for i, t in spaced.items() if i % 5 for at in range(len(t))
                               for c in contexts(t, at) for bits in range(9))

    def score(t):
        weights, total = collections.defaultdict(lambda: list(FIRST_WEIGHTS)), 0
        for at, byte in enumerate(t):
            here, bits = contexts(t, at), f"{ord(byte):08b}"
            for b in range(8):
                other = bits[:b] + "10"[int(bits[b])]
                inputs = [math.log((seen[c, bits[:b + 1]] + PRIOR) / (seen[c, other] + PRIOR)) for c in here]
                mine = weights[b, sum(seen[c, ""] > 0 for c in here)]
                wrong = 1 / (1 + math.exp(sum(w * x for w, x in zip(mine, inputs))))
                total += math.log10(1 - wrong)
                mine[:] = [w + RATE * wrong * x for w, x in zip(mine, inputs)]
        return total

    found = {r.doc_id: r.score for r in score_texts(documents(*rows).selectExpr("*", "doc_id % 5 <> 0 AS training")).collect()}
    assert found == {i: pytest.approx(score(t), rel=0.01) for i, t in spaced.items()}
    assert abs(found[8] - found[9]) > 0.1


def test_no_two_contexts_of_a_large_vocabulary_share_a_count():
    vocabulary = [f"{i * 7919 % 1000003:06d}".encode() for i in range(60_000)]
    wanted = collections.Counter()
    for word in vocabulary:
        for at, byte in enumerate(word + b" "):
            for order in ORDERS:
                before = word[:at] if order is None else (b" " * 4 + word[:at])[len(word[:at]) + 4 - order:]
                wanted[order, before, byte] += 1
    spelling = Spelling(vocabulary, np.ones(len(vocabulary), bool))
    assert len(wanted) * 8 > 1 << 18 and sorted(spelling.counts.tolist()) == sorted(wanted.values())


def test_counting_contexts_needs_little_memory():
    texts = [text(i, 500).encode() for i in range(700)]
    tracemalloc.start()
    try:
        Spelling(texts, np.ones(len(texts), bool))
        assert tracemalloc.get_traced_memory()[1] < 50 * sum(map(len, texts))
    finally:
        tracemalloc.stop()


def test_quality_rules(documents):
    good = [(100 + i, text(i, 120)) for i in range(30)]
    junk = [(200, text(1, 40).replace(" ", " ### ")), (201, text(2, 40).replace(" ", " | "))]
    found = {r.doc_id: r for r in filter_by_rules(documents(*ROWS, *good, *junk), prior_documents=20).collect()}
    assert all(found[i].kept for i, _ in good) and not any(found[i].kept for i, _ in junk)
    assert found[ROWS[-2][0]].n_repeat_words == 90 and found[ROWS[-2][0]].base_failed
    last = found[ROWS[-1][0]]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines) == (7, 9, 3, 1)
    assert found[0].n_words == 0 and found[0].base_failed
