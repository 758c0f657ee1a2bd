"""Made-up texts: words drawn from a small vocabulary."""

import random


def text(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


#: Null, empty, blank, one word, a word longer than a hashing piece, odd spaces, characters beyond ASCII.
ODD = [None, "", " \t\n", "one", "x" * 300_000 + " y", "a b\x0bc\r\nd", "É é Σας K 漢字 a_b"]
