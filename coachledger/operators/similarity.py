"""Keys that texts within a few edits of each other are sure to share.

An edit inserts, deletes or replaces one character. Joining on these keys finds
every near pair without comparing all texts; the caller then measures the real
distance of the pairs that met.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deletion_keys(text: Column, edits: int, length: int = 20) -> Column:
    """Hashes of what is left of the first ``length`` characters after any ``edits`` of them are dropped.

    Two texts within ``edits`` share such a rest. Shorter texts are filled up, so
    one with fewer characters may drop filling instead. These keys are selective
    but many: about half the square of the text's length for two edits.
    """
    filled = F.rpad(text, length, "\0")
    used = F.least(F.length(text) + edits, F.lit(length))
    cuts = F.array(*[F.array(*map(F.lit, places)) for places in combinations(range(1, length + 1), edits)])

    def rest(places: Column) -> Column:
        ends = [F.lit(0), *[places[n] for n in range(edits)], F.lit(length + 1)]
        return F.xxhash64(F.concat(*[F.substr(filled, a + 1, b - a - 1) for a, b in zip(ends, ends[1:])]))

    return F.array_distinct(F.transform(F.filter(cuts, lambda places: places[edits - 1] <= used), rest))


def _chunk_size(length: Column, edits: int, most: int) -> Column:
    return F.least(F.floor(length / (edits + 1)), F.lit(most)).cast("int")


def chunk_keys(text: Column, edits: int, most: int = 4) -> Column:
    """Hashes of the first ``edits`` + 1 chunks of ``text``, each of at most ``most`` characters.

    They go with the ``probe_keys`` of the other text.
    """
    size = _chunk_size(F.length(text), edits, most)
    return F.array(*[F.xxhash64(F.lit(n), F.substr(text, size * n + 1, size)) for n in range(edits + 1)])


def probe_keys(text: Column, edits: int, most: int = 4) -> Column:
    """Hashes of all places where ``text`` may hold a chunk of a text within ``edits`` of it.

    Fewer edits than chunks leave a chunk whole. Counted from the left, the first
    chunk that has as many edits before it as chunks before it, and none of its
    own, has moved by at most its number. So chunk 0 is looked for in one place,
    chunk 1 in three, and so on.
    """
    lengths = [F.greatest(F.length(text) + change, F.lit(0)) for change in range(-edits, edits + 1)]
    sizes = F.array_distinct(F.array(*[_chunk_size(length, edits, most) for length in lengths]))
    places = [(n, move) for n in range(edits + 1) for move in range(-n, n + 1)]

    def found(size: Column) -> Column:
        return F.array(*[F.xxhash64(F.lit(n), F.substr(text, F.greatest(size * n + move, F.lit(0)) + 1, size)) for n, move in places])

    return F.array_distinct(F.flatten(F.transform(sizes, found)))
