import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from sluice.llm.blocks import pack_sorted, part_bounds, unpack_sorted
from sluice.llm.tokens import Texts, window_hashes


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=8))
def test_words_are_those_between_ascii_white_space(texts):
    words = Texts(texts)
    assert words.sizes().tolist() == [len(t.split()) for t in texts]
    spelled = [words.data[a:b] for a, b in zip(words.starts, words.ends)]
    assert spelled == [w for t in texts for w in t.split()]
    assert len(set(words.hashes.tolist())) == len(set(spelled))


def test_words_longer_than_a_piece():
    long = b"a" * 700_000
    words = Texts([long + b" b " + long, b"b"])
    assert words.hashes[0] == words.hashes[2] != words.hashes[1] == words.hashes[3]


def test_equal_windows_have_equal_hashes():
    hashes = window_hashes(np.array([1, 2, 3, 1, 2, 3, 4], np.uint64), 3)
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 4
    assert len(window_hashes(np.array([1], np.uint64), 3)) == 0


@given(st.sets(st.integers(0, 2**64 - 1)))
def test_sorted_values_survive_packing(values):
    array = np.array(sorted(values), np.uint64)
    assert (unpack_sorted(pack_sorted(array)) == array).all()
    bounds = part_bounds(array, 4)
    assert [int(v) >> 60 for v in array] == np.repeat(np.arange(16), np.diff(bounds)).tolist()
