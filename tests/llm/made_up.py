"""Made-up input for the tests."""

import random


def words(rng: random.Random, count: int) -> str:
    """Made-up prose."""
    return " ".join("".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(count))
