import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm.packing import first_fit_decreasing, pack_documents

from tests.llm.words import ODD, text

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_first_fit_decreasing_equals_trying_every_bin():
    lengths = np.random.default_rng(5).integers(1, 100, 700).tolist() + [100, 100, 1]
    room, expected = [], {}
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, left in enumerate(room) if left >= lengths[item]), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else 100) - lengths[item]]
        expected[item] = at
    assert first_fit_decreasing(lengths, 100).tolist() == [expected[i] for i in range(len(lengths))]
    assert first_fit_decreasing([], 100).tolist() == []


@pytest.mark.parametrize("group_tokens", [500, 1 << 22])
def test_every_token_lies_in_one_sequence(documents, group_tokens):
    odd = [*ODD, "Don't!!", "l'État, (c'est) moi...", "a b été ÀB.", "İstanbul ΣΑΣ. ½ x²!", "end.́ q?!", "́a ß,", "3rd a1b2,c"]
    rows = [*enumerate(odd), *((100 + i, text(i, 1 + i * 7 % 300)) for i in range(150)), (100, text(9, 50)), (100, text(9, 50)), (None, "no id")]
    found = pack_documents(documents(*rows), TOKENIZER, length=64, group_tokens=group_tokens).collect()

    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows if i != 100)
    documents_found, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.shard == "old"
        if r.doc_id != 100:  # a repeated id
            documents_found[r.doc_id][r.start] = ids
            assert r.doc_tokens == len(dict(expected)[str(r.doc_id)])
        sequences[r.sequence_id].append((r.offset, r.length))
    joined = sorted((str(i), sum((p[s] for s in sorted(p)), [])) for i, p in documents_found.items())
    assert joined == expected
    assert sum(r.length for r in found if r.doc_id == 100 and r.start == 0) and len([r for r in found if r.doc_id == 100 and r.start == 0]) == 3
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 64


def test_little_padding_and_an_empty_table(documents):
    rows = [(i, text(i, 1 + i * 37 % 900)) for i in range(600)]
    found = pack_documents(documents(*rows), TOKENIZER, length=512).collect()
    tokens, sequences = sum(r.length for r in found), len({r.sequence_id for r in found})
    assert tokens > 0.98 * 512 * sequences
    assert pack_documents(documents(*rows).limit(0), TOKENIZER).count() == 0
