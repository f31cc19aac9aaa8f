"""Made-up texts for the tests: random words with planted copies and odd rows."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int, vocabulary: int = 5000, mark: str = "w") -> str:
    return " ".join(f"{mark}{rng.randrange(vocabulary)}" for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


ODD = [None, "", " \t\n ", "one", "One", "two words", "a b c", "été 你好 x y z", "same " * 300, "x " * 20000]
