from sluice.llm.sharding import shard_by_bytes

from tests.llm.words import ODD, text


def test_shards_are_even_and_slots_gapless(documents):
    rows = [*enumerate(ODD[:4] + ODD[5:]), *((i, text(i, 1 + i % 90)) for i in range(100, 700)), (100, text(100, 11)), (100, text(100, 11)), (None, "no id")]
    found = shard_by_bytes(documents(*rows), 7, buckets=16).collect()
    assert len(found) == len(rows) and sum(r.size for r in found) == sum(len((t or "").encode()) + 16 for _, t in rows)
    even, largest = sum(r.size for r in found) / 7, max(r.size for r in found)
    for shard in range(7):
        mine = [r for r in found if r.shard == shard]
        assert abs(sum(r.size for r in mine) - even) <= largest and sorted(r.slot for r in mine) == list(range(len(mine)))
    assert shard_by_bytes(documents((1, "a")).limit(0), 7).count() == 0
