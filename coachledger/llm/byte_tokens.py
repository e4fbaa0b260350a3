"""Fast tokenizing of whole texts with byte-level vocabularies."""

from __future__ import annotations

import json

import tiktoken

# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def letters_of_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves, others from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(others)}


def byte_encoding(definition: str) -> tiktoken.Encoding:
    """The encoding that a byte-level tokenizer definition (its JSON text) describes.

    A text gets the same ids as from the definition's own library, also where
    it holds the name of a special token. Merges must be numbered in the order
    in which they apply.
    """
    parts = json.loads(definition)
    vocabulary, letters = parts["model"]["vocab"], letters_of_bytes()
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in parts["model"]["merges"]]
    numbers = [vocabulary[token] for token in merged]
    if parts["pre_tokenizer"]["type"] != "ByteLevel" or parts["normalizer"] or numbers != sorted(numbers):
        raise ValueError("not a plain byte-level vocabulary with merges in order")
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)
