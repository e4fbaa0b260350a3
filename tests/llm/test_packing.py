"""Packing: tokens as the tokenizer gives them, every piece placed once, few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from coachledger.llm.byte_tokens import byte_encoding
from coachledger.llm.packing import pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "  two\n\n blanks  ", "tab\tand\xa0other space", "<|endoftext|> in text <|endoftext|>", "é　ü 🙂\n", "it's 5.00, isn't it?\n"]


def test_tokens_are_those_of_the_definition(prose):
    draw = random.Random(2)
    kinds = ["aZ'sé ", " \t\n\r\xa0\u3000\u200b", "0٣Ⅷ½", "漢字かな한글", "🙂👩‍👧", "\x00\x1c<|>_-#", "ǅʰ𝔘ß"]
    mixed = ["".join(draw.choice(draw.choice(kinds)) for _ in range(draw.randint(1, 80))) for _ in range(2000)]
    texts = ODD + mixed + [prose(1, 200), "漢字" * 20_000, "a" * 50_000, "\t" * 9000]
    direct = [code.ids for code in Tokenizer.from_file(TOKENIZER).encode_batch(texts, add_special_tokens=False)]
    with open(TOKENIZER, encoding="utf-8") as file:
        encoding = byte_encoding(file.read())
    assert [encoding.encode(text, allowed_special="all") for text in texts] == direct


def test_the_plan_places_every_length_and_wastes_little():
    draw = random.Random(1)
    counts = Counter(min(2048, max(1, int(draw.lognormvariate(6, 1)))) for _ in range(20_000))
    placed, sequences = Counter(), {}
    for length, first, after, sequence, offset in plan_sequences(counts):
        placed[length] += after - first
        for n in range(after - first):
            sequences.setdefault(sequence + n, []).append((offset, length))
    assert placed == counts
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 2048
    least = sum(length * n for length, n in counts.items()) / 2048
    assert len(sequences) <= 1.01 * least + 1
    assert plan_sequences({}) == []


def test_documents_come_back_whole(spark, prose):
    texts = [*ODD, None, prose(1, 9000), prose(2, 300), prose(2, 300)]
    docs = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, TOKENIZER).collect()
    encode = Tokenizer.from_file(TOKENIZER).encode
    for i, text in enumerate(texts):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(-(-len(ids) // 2048)))
        assert all(p.length == 2048 for p in pieces[1:])
        assert sum(p.length for p in pieces) == len(ids)
        for p in pieces:
            assert p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
