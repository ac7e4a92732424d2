"""Small made-up texts for the tests of this folder."""

import random


def prose(seed: int, n: int, vocabulary: int = 5000) -> str:
    """``n`` invented words."""
    source = random.Random(seed)
    return " ".join(f"w{source.randrange(vocabulary)}" for _ in range(n))
