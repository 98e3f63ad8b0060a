"""Made-up prose for the corpus tests."""

import random

SYLLABLES = "ka lo mi ne ru ta vi so pe da ".split()


def prose(words: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))
