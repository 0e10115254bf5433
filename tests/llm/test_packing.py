"""Packed documents against the tokenizer itself, and packings against the best ones; all texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from aidledger.llm import packing

SCHEMA = "doc_id long, text string, length string, task string, pieces string"


@pytest.fixture(scope="module")
def definition():
    return packing.tokenizer_definition()


def test_pieces_hold_each_text_and_fill_sequences(spark, definition):
    make = random.Random(5)
    texts = [None, "", " ", "one", "it's <|endoftext|> 12", "é 漢字" * 300, "word " * 700, " " * 3000 + "x"]
    texts += ["".join(make.choices("ab cé\n", k=make.randint(1, 400))) for _ in range(120)] + ["same words"] * 30
    rows = [(i, t, None, "x", None) for i, t in enumerate(texts)] + [(3, "one", None, None, None)]
    found = packing.packed_sequences(spark.createDataFrame(rows, SCHEMA), definition, room=256).collect()

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.CLOSING_ID]
        cuts = [0, *range(len(ids) % 256 or 256, len(ids) + 1, 256)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            pieces[doc_id, i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), tuple(ids[a:b])] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.tokens)) for r in found) == pieces

    held = defaultdict(list)
    for r in found:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        places.sort()
        assert [offset for offset, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 256
    assert len(held) <= -(-sum(r.length for r in found) // 256) + 1


def test_empty_table(spark, definition):
    assert packing.packed_sequences(spark.createDataFrame([], SCHEMA), definition).count() == 0


def test_long_texts_are_cut_where_no_token_reaches_over(definition, monkeypatch):
    monkeypatch.setattr(packing, "LONG_TEXT", 7)
    make = random.Random(6)
    encode, tokenizer = packing.encoder(definition), Tokenizer.from_str(definition)
    for _ in range(300):
        text = "".join(make.choices(["a", " ", "b's", "12", "\n", "é", ".", "漢"], k=60))
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=None)
def fewest(lengths: tuple[int, ...], room: int) -> int:
    """The fewest sequences possible, by trying every set of documents beside the longest one."""
    if not lengths:
        return 0
    longest, rest = lengths[0], lengths[1:]
    best = len(lengths)
    for chosen in range(1 << len(rest)):
        some = [n for i, n in enumerate(rest) if chosen >> i & 1]
        if longest + sum(some) <= room:
            left = tuple(n for i, n in enumerate(rest) if not chosen >> i & 1)
            best = min(best, 1 + fewest(left, room))
    return best


def test_packings_are_as_small_as_possible():
    make = random.Random(7)
    for _ in range(60):
        lengths = sorted((make.randint(1, 20) for _ in range(9)), reverse=True)
        packed = packing.fill_sequences(Counter(lengths), 20)
        assert packing.lengths_in(packed) == Counter(lengths)
        assert all(packing.room_left(filling, 20) >= 0 for filling, _ in packed)
        assert packing.sequences(packed) == fewest(tuple(lengths), 20) >= packing.least_sequences(Counter(lengths), 20)
