"""Helpers for the corpus tests."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def words() -> list[str]:
    """Made-up words of four letters and more."""
    draw = random.Random(5)
    return ["".join(draw.choice("abcdefghijklmnoprstuvwyz") for _ in range(draw.randint(4, 9))) for _ in range(3000)]


@pytest.fixture(scope="session")
def prose(words):
    """A function that gives ``n`` made-up words of running text, the same for the same seed."""

    def write(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join(draw.choice(words) for _ in range(n))

    return write
