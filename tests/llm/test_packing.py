"""Packed sequences: exact round trip, the tokenizer library's own ids, and few sequences."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from varzea.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)
TEXTS = [
    None, "", " ", "Hello  world\n\n it's 12345 o'clock\t!", "á ç 你好 🙂🙂   x\u0085y \x1c\x00z", "word " * 5000,
    "a <|endoftext|> b", "Hello  world\n\n it's 12345 o'clock\t!", "\r\n" * 700, "x" * 3000,
    "".join(map(chr, [*range(32, 0xD800, 7), *range(0x10000, 0x1FFFF, 31)])),
]


def test_ids_equal_those_of_the_tokenizer_library():
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in TEXTS:
        assert list(packing.token_ids(text, PATH)) == [*library.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("capacity", [1024, 50])
def test_documents_can_be_read_back(spark, capacity):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS * 3)] + [(None, "no id", "x"), (3, TEXTS[3], "x"), (3, TEXTS[3], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(5)
    packed = packing.pack_documents(docs, capacity=capacity)
    held = packed.collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in held:
        assert r.length * 4 == len(r.ids) and (r.piece == 0 or r.length == capacity)
        pieces[r.doc_id].append((r.piece, r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.ids))
    for doc_id, text in enumerate(TEXTS * 3):
        ids = packing.token_ids(text, PATH).tobytes()
        found = sorted(pieces[doc_id])
        assert b"".join(i for _, _, i in found) == ids * (3 if doc_id == 3 else 1)
        if doc_id != 3:
            assert [s for _, s, _ in found] == list(np.cumsum([0, *(len(i) // 4 for _, _, i in found)])[:-1])
    assert len(pieces[None]) == 1
    for parts in sequences.values():
        end = 0
        for offset, ids in sorted(parts):
            assert offset == end
            end += len(ids) // 4
        assert end <= capacity
    whole = {r.sequence_id: bytes(r.ids) for r in packing.training_sequences(packed).collect()}
    assert whole == {i: b"".join(ids for _, ids in sorted(parts)) for i, parts in sequences.items()}


def test_no_documents_no_pieces(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("low, high, many", [(1, 1023, 40_000), (300, 700, 40_000), (1, 1023, 200), (341, 341, 1000), (1, 5, 9)])
def test_plans_hold_every_piece_in_few_sequences(low, high, many):
    counts = np.bincount(np.random.default_rng(high).integers(low, high + 1, many), minlength=1025)
    patterns = packing.plan(counts, 1024)
    held = Counter()
    for lengths, count in patterns:
        assert count > 0 and sum(lengths) <= 1024
        for length in lengths:
            held[length] += count
    assert held == {length: n for length, n in enumerate(counts) if n}
    fewest = -(-int(counts @ np.arange(1025)) // 1024)
    assert sum(p.count for p in patterns) <= fewest * 1.006 + 10


def test_plans_do_not_grow_with_the_input():
    counts = np.bincount(np.random.default_rng(1).integers(1, 1024, 20_000), minlength=1025)
    assert len(packing.plan(counts * 1_000_000, 1024)) < 3 * len(packing.plan(counts, 1024))
