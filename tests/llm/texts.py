"""Small invented tables for the text operators, with odd rows."""

import random

WORDS = "the river and old mill turned slowly under grey skies while people carried bread along narrow lanes".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    return [None, "", "  \n\t ", "word", "é ü ñ", "   x", "a" * 30_000, "Ends with spaces   "]
