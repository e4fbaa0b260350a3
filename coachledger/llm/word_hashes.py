"""Hashes of words and of word runs, computed for many texts at once.

Words are the runs of characters other than ASCII white space, with A-Z in
lower case. A word's hash is a polynomial in random numbers that stand for its
bytes, modulo 2^64, so all words of a batch come from one running sum.
"""

from __future__ import annotations

from functools import cache

import numpy as np

RUN = 5
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IN_WORDS = bytes(byte not in (0x20, *range(0x09, 0x0E)) for byte in range(256))
_KEPT_POWERS = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Each 64-bit value scattered over all 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_WEIGHTS = mixed(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()


def _new_powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.cumprod(powers)


@cache
def _first_powers(base: int) -> np.ndarray:
    return _new_powers(base, _KEPT_POWERS)


def powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2^64, from 1; those that most calls need are computed once."""
    return _first_powers(base)[:count] if count <= _KEPT_POWERS else _new_powers(base, count)


def running_sums(values: np.ndarray) -> np.ndarray:
    """The sum of all values before each place, and of all."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def hashes_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of the bytes ``data``."""
    values = _VALUES.take(data)
    values *= powers_of(_BASE, len(data))
    sums = running_sums(values)
    return mixed((sums[ends] - sums[starts]) * powers_of(_INVERSE, len(data) + 1)[starts] + (ends - starts).astype(np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of ``texts`` in a row, and how many words each text has."""
    coded = [text.encode() for text in texts]
    data = b" ".join([b"", *coded, b""])
    inside = np.frombuffer(data.translate(_IN_WORDS), dtype=bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    limits = np.cumsum([len(text) + 1 for text in coded])
    return hashes_of_spans(np.frombuffer(data, dtype=np.uint8)[1:], starts, ends), np.diff(np.searchsorted(starts, limits), prepend=0)


def run_hashes(words: np.ndarray, length: int = RUN) -> np.ndarray:
    """The hash of each run of ``length`` words; fewer words are one run, none have no run."""
    length = min(length, len(words))
    if length == 0:
        return words
    runs = len(words) - length + 1
    total = np.full(runs, length, dtype=np.uint64)
    for at in range(length):
        total += words[at : at + runs] * _WEIGHTS[at]
    return mixed(total)


def stretch_hashes(runs: np.ndarray, length: int) -> np.ndarray:
    """The hash of each ``length`` runs in a row."""
    sums = running_sums(mixed(runs) * powers_of(_BASE, len(runs)))
    return mixed((sums[length:] - sums[:-length]) * powers_of(_INVERSE, max(len(runs) - length + 1, 0)))


def run_sequences(texts: list[str], length: int = RUN) -> list[np.ndarray]:
    """The hashes of the runs of each text, in the order of the text."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    runs = run_hashes(words, length) if len(words) >= length else words
    return [
        runs[end - count : end - length + 1] if count >= length else run_hashes(words[end - count : end], length)
        for end, count in zip(ends.tolist(), counts.tolist())
    ]


def shingle_sets(texts: list[str], length: int = RUN) -> list[np.ndarray]:
    """The distinct runs of each text, in ascending order of their hashes."""
    sets = []
    for runs in run_sequences(texts, length):
        own = np.sort(runs)
        fresh = np.ones(len(own), dtype=bool)
        np.not_equal(own[1:], own[:-1], out=fresh[1:])
        sets.append(own[fresh])
    return sets
