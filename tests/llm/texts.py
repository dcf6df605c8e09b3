"""Invented texts for the tests of this folder."""

import random


def prose(seed: int, words: int) -> str:
    """Text of made-up words, always the same for a seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ba", "ke", "lo", "mi", "nu", "ra", "so", "ti"]) for _ in range(draw.randint(1, 5)))
                    for _ in range(words))


ODD = [None, "", " ", "\n\t ", "a", "one two", "é ü 😀", "x" * 3000, "same " * 500, "two  spaces \n and more "]
