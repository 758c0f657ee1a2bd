from sluice.llm.components import connected_components
from sluice.llm.near_duplicates import find_near_duplicates, shingle_sets

from tests.llm.words import ODD, text


def expected(rows):
    """Groups by comparing every pair of sets."""
    sets = [set(s.tolist()) for s in shingle_sets([(t or "").encode() for _, t in rows])]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {(rows[i][0], len(sets[i]), min(r[0] for r, g in zip(rows, group) if g == group[i])) for i in range(len(rows))}


def test_groups_equal_those_of_all_pairs(documents):
    rows = list(enumerate(ODD + ODD[1:5]))
    for base in range(12):
        words = text(base, 60 + 40 * base).split()
        for copy in range(6):  # each copy changes a few more words, so that some are linked only through others
            rows.append((100 * (base + 1) - copy, " ".join(words)))
            for k in range(max(1, len(words) // 30)):
                words[(7 * copy + 29 * k) % len(words)] = f"new{copy}-{k}"
    found = find_near_duplicates(documents(*rows))
    assert "text" in found.columns and found.columns.count("shard") == 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == expected(rows)
    assert {r.doc_id for r in found.where("kept").collect()} == {c for _, _, c in expected(rows)}
    assert {r.doc_id: r.text for r in found.collect()} == dict(rows)


def test_no_documents(documents, spark):
    assert find_near_duplicates(documents((1, "a b")).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}
