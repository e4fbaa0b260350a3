"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds every substring of a sample of its
texts. A text is cut, from left to right, into the longest phrases that the
automaton knows. Text in the automaton's own language gives few, long phrases;
text in another gives many short ones. The number of phrases times the
logarithm of the sample's length, per letter, estimates the cross entropy, and
the language with the smallest value wins.

The automata are learned from a bounded sample: whole texts, about
``texts_per_language`` of them for each language, none over ``most_letters``
long. So their size does not grow with the corpus. Only transitions that exist
are stored, so it does not grow with the alphabet either. Predicting reads every
text whole. Texts are parsed in blocks, many at once; where a phrase goes on from
one block to the next, the next is parsed again from there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.staging import small_batches

BLOCK = 1024
STRIP = 64
CHUNK_LETTERS = 500_000
UNKNOWN = "und"
MAX_ENTROPY = 10.0  # text of a learned language takes 2 to 6 bits a letter, random letters over 12

_SPACE, _RARE, _PAD = 0, 1, 2  # symbols for any non-letter, a letter no sample has, and what lies behind the end of a text


def symbol_table(texts: list[str]) -> np.ndarray:
    """A symbol for each code point: the letters of ``texts`` have their own, other letters share one."""
    letters = sorted({c for text in texts for c in text if c.isalpha()})
    table = np.array([_RARE if chr(c).isalpha() else _SPACE for c in range(0x110000)], dtype=np.int32)
    table[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
    return table


def symbols_of(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all ``texts`` in a row, with runs of non-letters as one space, and the text each belongs to."""
    lowered = [text.lower() for text in texts]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in lowered])
    symbols = table[points]
    keep = symbols != _SPACE
    keep[1:] |= (symbols[:-1] != _SPACE) & (owner[1:] == owner[:-1])
    return symbols[keep], owner[keep]


def suffix_automaton(symbols: np.ndarray) -> list[dict[int, int]]:
    """The transitions of each state of the suffix automaton of ``symbols``; state 0 is the start."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        state = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = state
    return steps


def packed_steps(steps: list[dict[int, int]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, entries): transitions in one array, each at its state's place plus its symbol.

    An entry is its state in the upper half and the next state in the lower
    one. States are tried at random places until no two entries meet, those
    with most transitions first.
    """
    sizes = np.array([len(step) for step in steps], dtype=np.int64)
    state = np.repeat(np.arange(len(steps)), sizes)
    symbol = np.fromiter((s for step in steps for s in step), dtype=np.int64, count=len(state))
    target = np.fromiter((t for step in steps for t in step.values()), dtype=np.int64, count=len(state))
    draw, room = np.random.default_rng(0), 2 * len(state) + 1
    place, entries = np.zeros(len(steps), dtype=np.int32), np.full(room + width, -1, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    for few in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        waiting = np.isin(state, few)
        own, symbols, targets = state[waiting], symbol[waiting], target[waiting]
        while len(own):
            place[np.unique(own)] = draw.integers(0, room, len(np.unique(own)))
            slot = place[own] + symbols
            first = np.zeros(len(own), dtype=bool)
            first[np.unique(slot, return_index=True)[1]] = True
            clash = np.isin(own, own[(entries[slot] >= 0) | ~first])
            entries[slot[~clash]] = own[~clash] << 32 | targets[~clash]
            own, symbols, targets = own[clash], symbols[clash], targets[clash]
    return place, entries


@dataclass
class CrossParser:
    """The automata of all languages in one table.

    ``place`` and ``entries`` hold the transitions as ``packed_steps`` gives
    them. ``first_steps`` has, for each language and symbol, the state after the
    first letter of a phrase, and ``starts`` the state before it. ``weights`` are
    the logarithms of the samples' lengths.
    """

    languages: list[str]
    table: np.ndarray
    place: np.ndarray
    entries: np.ndarray
    first_steps: np.ndarray
    starts: np.ndarray
    weights: np.ndarray

    def walk(self, rows: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after ``rows`` of symbols, and how many phrases began there, per language and column."""
        phrases = np.zeros_like(state)
        for row in rows:
            entry = self.entries[self.place[state] + row]
            fresh = entry >> 32 != state
            phrases += fresh & (row != _PAD)
            state = np.where(fresh, self.first_steps[:, row], entry & 0xFFFFFFFF)
        return state, phrases

    def phrases(self, grid: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How many phrases begin in each column of ``grid``, per language; a column goes on from the one before it unless it is ``first``."""
        strips = grid.reshape(BLOCK // STRIP, STRIP, grid.shape[1])
        state = np.repeat(self.starts[:, None], grid.shape[1], axis=1)
        ends, counts = np.zeros((2, len(strips), *state.shape), dtype=np.int64)
        for strip, rows in enumerate(strips):
            state, counts[strip] = self.walk(rows, state)
            ends[strip] = state
        due = np.flatnonzero(~first)
        while len(due):
            state = ends[-1][:, due - 1]
            for strip, rows in enumerate(strips):
                state, counts[strip][:, due] = self.walk(rows[:, due], state)
                apart = (state != ends[strip][:, due]).any(axis=0)
                ends[strip][:, due] = state
                due, state = due[apart], state[:, apart]
                if not len(due):
                    break
            due = due[due + 1 < len(first)] + 1
            due = due[~first[due]]
        return counts.sum(axis=0)

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each text its cross entropy in each language, and its number of letters."""
        symbols, owner = symbols_of(texts, self.table)
        letters = np.bincount(owner[symbols != _SPACE], minlength=len(texts))
        lengths = np.bincount(owner, minlength=len(texts))
        blocks = -(-lengths // BLOCK)
        first_block, first_symbol = np.cumsum(blocks) - blocks, np.cumsum(lengths) - lengths
        place = np.arange(len(symbols)) - first_symbol[owner]
        grid = np.full((BLOCK, int(blocks.sum())), _PAD, dtype=np.int32)
        grid[place % BLOCK, first_block[owner] + place // BLOCK] = symbols
        first = np.zeros(grid.shape[1], dtype=bool)
        first[first_block[blocks > 0]] = True
        total = np.zeros((len(texts), len(self.languages)))
        np.add.at(total, np.repeat(np.arange(len(texts)), blocks), self.phrases(grid, first).T)
        return total * self.weights / np.maximum(lengths, 1)[:, None], letters

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Each text's language, how far the runner-up lies behind it (0 to 1), and its cross entropy in bits a letter."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        entropy, letters = self.entropies(texts)
        best = entropy.argmin(axis=1)
        ranked = np.sort(entropy, axis=1)
        other = ranked[:, 1] if len(self.languages) > 1 else np.full(len(texts), self.weights.max())
        score = np.clip(1 - ranked[:, 0] / np.maximum(other, 1e-9), 0, 1)
        known = letters > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0), ranked[:, 0]


def build_parser(samples: dict[str, list[str]]) -> CrossParser:
    """A parser that knows the languages of ``samples``, a list of texts for each."""
    languages = sorted(samples)
    table = symbol_table([text.lower() for texts in samples.values() for text in texts])
    width = int(table.max(initial=_PAD)) + 1
    steps: list[dict[int, int]] = []
    starts, weights, first_steps = [], [], np.zeros((len(languages), width), dtype=np.int64)
    for number, language in enumerate(languages):
        symbols, _ = symbols_of(samples[language], table)
        own, offset = suffix_automaton(symbols), len(steps)
        first_steps[number] = offset
        first_steps[number, list(own[0])] = [offset + state for state in own[0].values()]
        starts.append(offset)
        weights.append(np.log2(max(len(symbols), 2)))
        steps += [{}, *({symbol: offset + state for symbol, state in step.items()} for step in own[1:])]
    return CrossParser(languages, table, *packed_steps(steps, width), first_steps, np.array(starts, np.int64), np.array(weights))


def learn_parser(labelled: DataFrame, texts_per_language: int = 24, most_letters: int = 20_000) -> CrossParser:
    """A parser for every value of ``lang`` in ``labelled`` (``text``, ``lang``).

    About ``texts_per_language`` different texts of each language are drawn by
    a hash of the text, so copies of one text count once, and learned whole.
    Texts of more than ``most_letters`` letters are not drawn. Rows without a
    label or text teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & (F.length("text") <= most_letters)).select(
        "lang", "text", F.xxhash64("text").alias("_hash")
    )
    counts = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.approx_count_distinct("_hash").alias("n")).collect()}
    if not counts:
        return build_parser({})
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / max(n, 1)))])
    drawn = F.pmod(F.col("_hash"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    samples: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in usable.where(drawn).select("lang", "text").distinct().orderBy("lang", "text").collect():
        samples[row["lang"]].append(row["text"])
    return build_parser({lang: texts for lang, texts in samples.items() if any(c.isalpha() for t in texts for c in t)})


def in_chunks(texts: list[str], letters: int = CHUNK_LETTERS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``letters`` characters, one text at least."""
    start = size = 0
    for at, text in enumerate(texts):
        if size and size + len(text) > letters:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def with_language(docs: DataFrame, parser: CrossParser) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``entropy``; ``und`` and 0 for a text that is NULL or has no letters."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(parser))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = CrossParser(**shared.value)
        for batch in batches:
            texts = [text or "" for text in batch]
            guesses = []
            for start, end in in_chunks(texts):
                guesses.append(pd.DataFrame(dict(zip(("lang_pred", "score", "entropy"), own.predict(texts[start:end])))))
            yield pd.concat(guesses, ignore_index=True)

    guess = F.pandas_udf(predict, "lang_pred string, score double, entropy double")
    named = ("lang_pred", "score", "entropy")
    kept = [c for c in docs.columns if c not in named]
    return small_batches(docs).withColumn("_guess", guess("text")).select(*kept, *[f"_guess.{c}" for c in named])


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text some learned language explains.

    Texts that are NULL or have no letters go, and so do those that cost more
    than ``MAX_ENTROPY`` bits a letter in every language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(learn_parser(docs)))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = CrossParser(**shared.value)
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for start, end in in_chunks(texts):
                language, _, entropy = own.predict(texts[start:end])
                yield batch.slice(start, end - start).filter(pa.array((np.array(language) != UNKNOWN) & (entropy <= MAX_ENTROPY)))

    return small_batches(docs).mapInArrow(keep, docs.schema)


def identify_languages(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out.

    One row per row of ``docs``. A NULL ``doc_id`` counts as not held out.
    Without any labelled text all languages are ``und``.
    """
    held_out = F.coalesce(is_held_out(F.col("doc_id")), F.lit(False))
    parser = learn_parser(docs.where(~held_out))
    return with_language(docs.select("doc_id", held_out.alias("held_out"), "text"), parser).drop("text")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents under ``root``."""
    return identify_languages(spark.read.parquet(f"{root}/documents.parquet"))
