"""A bitwise context-mixing model of texts, whose mixing weights learn while a text is read.

A text is its words, each followed by a space; one more space ends it. It is read bit by bit. Several
predictors each know how often a bit was 1 in one context: the bits so far of the byte, with the two to
five bytes before it, which reach into the words before, or with the whole word so far. The
predictions, as log-odds, are added with weights; a gate, the bit's place in its byte and how many of the contexts are
known, picks the set of weights. After each bit, its set moves towards the predictors that were right.

A context and the byte that follows are one 64-bit key, with the byte in its last 8 bits. Keys that
agree in all but their last bits thus share the first bits of that byte, so sorted keys with
counts hold the counts of all bits. No two contexts share a count, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from sluice.llm.tokens import groups_of, mix, powers

ORDERS = (2, 3, 5, None)  # bytes before the coded one; None: the word so far
PRIOR = 0.4
#: By context, the weights that reading begins with, and how fast they learn; chosen on training texts scored without their own counts.
FIRST_WEIGHTS = (0.2, 0.35, 0.6, 0.25)
RATE = 0.01
#: Longer texts are read in pieces of this many bytes, side by side, each with the first weights.
PIECE = 1 << 12
#: Bytes read at once, and those whose keys are made at once, which a processor's cache holds.
RUN = 2 << 20
_CACHED = 1 << 15
_ONE, _RATE, _MOST = np.float32(1), np.float32(RATE), np.float32(20)
_BEFORE = b" " * 5
_SALTS = mix(powers(0xD1342543DE82EF95, len(ORDERS) + len(_BEFORE) + 1))
_FOLLOWING = np.uint64(0xFF)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSES = powers(_BASE, _CACHED), powers(pow(_BASE, -1, 1 << 64), _CACHED)

#: Fewer occurrences than this are told apart exactly, as pairs; of more, only the log-odds are kept, in steps of ``_FINE``.
_EXACT = 12
_PAIRS = np.array([(same, total - same) for total in range(_EXACT) for same in range(total + 1)])
_FINE = 0.14
_MIDDLE = len(_PAIRS) + (256 - len(_PAIRS)) // 2


def _log_odds(same: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.log((same + PRIOR) / (other + PRIOR))


#: The log-odds that each code of ``bit_codes`` stands for.
_EVIDENCE = np.concatenate([_log_odds(*_PAIRS.T), (np.arange(len(_PAIRS), 256) - _MIDDLE) * _FINE]).astype(np.float32)


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
    for i, text in enumerate(texts):
        padded = _BEFORE + text + b" "
        for at in range(0, len(text) + 1, PIECE):
            yield i, padded[at:at + len(_BEFORE) + PIECE]


def _runs(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes of about ``RUN`` at a time; where the coded bytes of each piece start, how many they are, and the piece's text."""
    pieces = list(_pieces(texts))
    for first, last in groups_of([len(p) for _, p in pieces], RUN):
        lengths = np.array([len(p) for _, p in pieces[first:last]])
        yield (np.frombuffer(b"".join(p for _, p in pieces[first:last]), np.uint8), np.cumsum(lengths) - lengths + len(_BEFORE),
               lengths - len(_BEFORE), np.array([i for i, _ in pieces[first:last]]))


def _joint(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For all bytes, a key of all contexts together, and a hash of the word so far.

    From five bytes on, the word so far has all bytes of the other contexts; the five bytes before have any shorter one.
    """
    at = np.arange(len(data))
    first = np.concatenate([[True], data[:-1] == 32])
    first[begins] = True
    begin = np.maximum.accumulate(np.where(first, at, 0))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[:len(data)])])
    word = (sums[:-1] - sums[begin]) * _INVERSES[begin]
    length = np.minimum(at - begin, len(_BEFORE))
    longest = np.where(length == len(_BEFORE), word, _before(data) >> np.uint64(64 - 8 * len(_BEFORE)))
    return mix(longest + _SALTS[len(ORDERS):].take(length)) & ~_FOLLOWING | data, word


def _before(data: np.ndarray) -> np.ndarray:
    """The 8 bytes before each byte as one number, the last one highest."""
    return np.ndarray(len(data), "<u8", bytes(8) + data.tobytes(), strides=(1,))


def _spelled(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every coded byte among the distinct cases of a byte after all its contexts, and the keys of these cases, a row a context."""
    joint, word = np.empty(len(data), np.uint64), np.empty(len(data), np.uint64)
    for first, last in groups_of((lengths + len(_BEFORE)).tolist(), _CACHED):
        run = slice(starts[first] - len(_BEFORE), starts[last - 1] + lengths[last - 1])
        joint[run], word[run] = _joint(data[run], starts[first:last] - starts[first])
    coded = np.ones(len(data), bool)
    for back in range(1, len(_BEFORE) + 1):
        coded[starts - back] = False
    joint = joint[coded]
    cases = _distinct(joint)
    places, example = _places(joint, cases), np.empty(len(cases), np.int64)
    example[places] = np.flatnonzero(coded)
    before = _before(data)[example]
    contexts = np.stack([word[example] if order is None else before >> np.uint64(64 - 8 * order) for order in ORDERS])
    return places, mix(contexts + _SALTS[:len(ORDERS), None]) & ~_FOLLOWING | data[example]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, their summed counts, and the place of each given key among them."""
    distinct = _distinct(keys)
    index, total = _places(keys, distinct), np.zeros(len(distinct), np.int64)
    np.add.at(total, index, counts)
    return distinct, total, index


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.concatenate([np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1]])]


class Spelling:
    """Some texts as keys: the distinct ``keys``, sorted, and ``counts``, how often the texts marked ``known`` have them."""

    def __init__(self, texts: list[bytes], known: np.ndarray):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for data, starts, lengths, owner in _runs(texts):
            places, keys = _spelled(data, starts, lengths)
            counts = np.bincount(places[np.repeat(known[owner], lengths)], minlength=keys.shape[1])
            found += [sum_by_key(of_context, counts)[:2] for of_context in keys]
        self.keys, self.counts, _ = sum_by_key(*(np.concatenate(c) for c in zip(*found)))


def bit_codes(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For sorted distinct ``keys``, by bit of the byte: a code for how often the context had this bit and the other one."""
    out = np.zeros((8, len(keys)), np.uint8)
    inner = counts
    for bit in range(7, -1, -1) if len(keys) else ():
        node = keys >> np.uint64(8 - bit)
        starts = np.flatnonzero(np.concatenate([[True], node[1:] != node[:-1]]))
        outer = np.repeat(np.add.reduceat(counts, starts), np.diff(np.append(starts, len(keys))))
        rough = np.clip(np.rint(_log_odds(inner, outer - inner) / _FINE), len(_PAIRS) + 1 - _MIDDLE, _MIDDLE - len(_PAIRS) - 1) + _MIDDLE
        out[bit] = np.where(outer < _EXACT, outer * (outer + 1) // 2 + inner, rough)
        inner = outer
    return out


def _places(keys: np.ndarray, distinct: np.ndarray) -> np.ndarray:
    """The places of ``keys`` among the ``distinct`` ones, all of which are known to be there."""
    out, missing, left = np.zeros(len(keys), np.int32), None, np.arange(len(distinct), dtype=np.int32)
    for factor in powers(_BASE, 200)[1:]:
        # Keys that share a slot are left to the next factor, so a filled slot is always right.
        shift = np.uint64(61 - len(left).bit_length())
        table, slots = np.full(1 << (64 - int(shift)), -1, np.int32), distinct[left] * factor >> shift
        table[slots] = left
        table[slots[table[slots] != left]] = -1
        left = left[table[slots] < 0]
        if missing is None:
            for at in range(0, len(keys), _CACHED):
                out[at:at + _CACHED] = table.take((keys[at:at + _CACHED] * factor >> shift).view(np.int64))
            missing = np.flatnonzero(out < 0)
        else:
            out[missing] = found = table[keys[missing] * factor >> shift]
            missing = missing[found < 0]
        if not len(missing):
            return out
    raise ValueError("a key is not among the distinct ones")


def read(texts: list[bytes], codes: np.ndarray) -> np.ndarray:
    """The log10 probability of each text.

    ``codes`` has the ``bit_codes`` of all ``keys`` of the texts' ``Spelling``, a row a key. All pieces are read side by side, a byte at a time; each
    has weights of its own. The bits of a byte have a set each, so they can be read and learned from at once.
    """
    codes = np.ascontiguousarray(codes).view(np.uint64)[:, 0]  # those of all bits as one number
    runs = [(*_spelled(data, starts, lengths), lengths, owner) for data, starts, lengths, owner in _runs(texts)]
    distinct = _distinct(np.concatenate([np.zeros(0, np.uint64), *(_distinct(keys.ravel()) for _, keys, _, _ in runs)]))
    nats, sets, contexts = np.zeros(len(texts)), len(ORDERS) + 1, np.arange(len(ORDERS))[:, None]
    for places, keys, lengths, owner in runs:
        # The codes of all contexts lie side by side, so that what one byte needs is read at once.
        evidence = np.empty(keys.shape[::-1], np.uint64)
        for context, of_context in enumerate(keys):
            own = _distinct(of_context)
            evidence[:, context] = codes[np.searchsorted(distinct, own)][_places(of_context, own)]
        known, starts = (evidence.view(np.uint8)[:, ::8] > 0).sum(axis=1, dtype=np.int8), np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, owner = starts[order], lengths[order], owner[order]
        # By context and piece: the weights of the set in use, for all bits; and those of all sets, which a change of set looks up.
        used, chosen = np.empty((len(ORDERS), len(starts), 8), np.float32), np.zeros(len(starts), np.int8)
        used[:] = np.array(FIRST_WEIGHTS)[:, None, None]
        kept, piece_nats = np.repeat(used[:, None], sets, axis=1), np.zeros((len(starts), 8))
        for at, n in enumerate(np.searchsorted(-lengths, -np.arange(lengths[0])).tolist()):
            here = places.take(starts[:n] + at)
            wanted = known.take(here)
            changed = np.flatnonzero(wanted != chosen[:n])
            if len(changed):
                kept[contexts, chosen[changed], changed] = used[:, changed]
                chosen[changed] = new = wanted[changed]
                used[:, changed] = kept[contexts, new, changed]
            inputs = _EVIDENCE.take(np.ascontiguousarray(evidence.take(here, axis=0).T).view(np.uint8), mode="clip").reshape(-1, n, 8)
            weights = used[:, :n]
            against = (weights * inputs).sum(axis=0)
            np.negative(against, out=against)
            np.exp(np.minimum(against, _MOST, out=against), out=against)
            piece_nats[:n] -= np.log1p(against)
            against /= against + _ONE
            against *= _RATE
            inputs *= against
            weights += inputs
        nats += np.bincount(owner, piece_nats.sum(axis=1), len(texts))
    return nats / np.log(10)
