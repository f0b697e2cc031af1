"""Packing: every token once, no gaps, and few sequences."""

import os
from array import array

import pytest
from tokenizers import Tokenizer

from commutegrid.llm import packing

DIR = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not DIR, reason="TOKENIZER_DIR is not set")


def test_round_trip_and_places(spark):
    texts = ["one two three", None, "", "Ünïcode <|endoftext|> text", "word " * 700, "x" * 50] * 3
    docs = spark.createDataFrame([(i if i else None, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, piece int")
    rows = packing.packed(docs, f"{DIR}/byte_bpe_50k.tiktoken", capacity=256, open_bins=4).collect()
    plain = Tokenizer.from_file(f"{DIR}/byte_bpe_50k.json")
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == (i or None)), key=lambda r: r.piece)
        ids = array("I", b"".join(r.ids for r in pieces)).tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert all(r.length == 256 for r in pieces[1:])
    for number in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert packing.packed(docs.limit(0), f"{DIR}/byte_bpe_50k.tiktoken").collect() == []


@pytest.mark.parametrize("space", [" ", "\t", "\n", "\u2003", " \n"])
def test_very_long_white_space(space):
    encode, plain = packing.encoder(f"{DIR}/byte_bpe_50k.tiktoken"), Tokenizer.from_file(f"{DIR}/byte_bpe_50k.json")
    long = space * (2_000_000 // len(space))
    for text in (long[:60_000], f"x  y{long}b.{long[:60_000]}<|endoftext|>{long[:70_000]}\x1cz "):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids


def test_the_tightest_bin_is_chosen_and_the_fullest_closes():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [bins.place(n) for n in (5, 8, 9)] == [(2, 0), (3, 0), (4, 0)]
    assert bins.place(5) == (2, 5)
    assert bins.place(2) == (5, 0)
