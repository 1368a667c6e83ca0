"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from liftboard.llm import bpe
from liftboard.llm.pretokens import pretoken_starts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FILE = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
RANKS = bpe.read_ranks(FILE)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})

TEXTS = [
    "They're here; we'll see 'em, I'd say. Don't 'rest! ''s '' 's\n's",
    "  two  spaces \n\n and\ttabs  　x   ",
    "été Straße 中文字 🙂🙂 ½ ² 12345 a1b2",
    "'ll'll'lx're'r'v've'VE <|endoftext|> x" + " " * 5,
    "", None, " ", "'", "a" * 3000, "ab " * 4000, "é" * 500 + "'s",
]


def same_starts(texts):
    joined, limits = "".join(texts), np.cumsum([0, *map(len, texts)])
    got = pretoken_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), limits[:-1])
    want = [m.start() + k for k, t in zip(limits, texts) for m in regex.finditer(PATTERN, t)]
    assert got.tolist() == want


@settings(max_examples=400, deadline=None)
@given(st.lists(st.text(alphabet="'strevmldaX1 \n !é²", max_size=90), max_size=4))
def test_starts_match_the_expression(texts):
    same_starts(texts)


def test_ids_offsets_and_round_trip(spark):
    rows = [*enumerate(TEXTS), (None, "no id"), (0, TEXTS[0])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, ids int")
    back = bpe.decode(bpe.decode(bpe.encode(docs, FILE), FILE), FILE).collect()
    assert len(back) == len(rows)
    for row, (doc_id, text) in zip(back, rows):
        data = (text or "").encode()
        assert row.doc_id == doc_id and bytes(row.decoded) == data
        assert row.ids == LIBRARY.encode_ordinary(text or "")
        pieces = [data[a:b] for a, b in zip(row.offsets, [*row.offsets[1:], len(data)])]
        assert [RANKS[p] for p in pieces] == row.ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, FILE), FILE).collect() == []
