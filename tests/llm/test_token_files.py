"""Exact round trips of token ids through the coder and the files."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from liftboard.llm import token_files as T
from liftboard.llm.range_coder import MOST_IDS, decode_block, encode_block
from liftboard.llm.words import text_slices

FILE = os.path.join(os.environ["TOKENIZER_DIR"], T.VOCABULARY)
TEXTS = [
    "They're here, WE'LL see 3 cats!! été", None, "", " \n", "<|endoftext|> a b c \x1c d\x0be", "中文字 🙂 é ́x",
    "word " * 5000, "x" * 3000, "They're here, WE'LL see 3 cats!! été",
]


def same(ids):
    block = encode_block(np.array(ids))
    assert decode_block(block).tolist() == list(ids)
    return len(block)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, MOST_IDS - 1) | st.integers(0, 3), max_size=400))
def test_any_ids_come_back(ids):
    same(ids)


def test_blocks_adapt_to_what_is_frequent():
    random = np.random.default_rng(3)
    even = random.integers(0, 50_000, 300_000)
    skewed = np.minimum(random.zipf(1.3, 300_000), 49_999)
    phrase = np.tile(random.integers(0, 50_000, 1000), 300)
    sizes = [same(x) / len(x) for x in (even, skewed, phrase)]
    # Even ids have 15.6 bits each; lanes take some more.
    assert sizes[0] < 2.3 and sizes[1] < 1.2 and sizes[2] < 0.5


def test_damage_is_recognised():
    block = bytearray(encode_block(np.arange(5000)))
    block[-9] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        decode_block(bytes(block))
    with pytest.raises(ValueError, match="ids must be"):
        encode_block(np.array([MOST_IDS]))


def test_files_hold_the_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "BLOCK_IDS", 1000)
    rows = [(9 * k % 7, t) for k, t in enumerate(TEXTS[:7])] + [(50, TEXTS[7]), (None, TEXTS[8])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    T.write_tokens(docs, FILE, f"{tmp_path}/tokens")
    library, at = Tokenizer.from_file(FILE), 0
    got = T.read_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0])):
        want = [*library.encode(text or "", add_special_tokens=False).ids, T.END_OF_TEXT]
        assert (row.doc_id, row.start) == (doc_id, at)
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        at += len(want)


def test_empty_table(spark, tmp_path):
    T.write_tokens(spark.createDataFrame([], "doc_id long, text string"), FILE, f"{tmp_path}/tokens")
    assert T.read_tokens(spark, f"{tmp_path}/tokens").collect() == []


# Made up for the test: pieces that vocabularies join, split or change together with what is beside them.
PARTS = [
    "They", "'", "'s", "'RE", "re", "ll", "42", "7", "!", "!!", "...", "=", "<", "\u0338", "h", "H", "\u0331", "\u0301", "é", "İ",
    "ß", "Σ", "—", "½", "٣", "中", "🙂", "\xa0", "\x1c", "\x00", "_", "<|endoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>", " ", "\n",
]


@pytest.mark.parametrize("digits", [r"[\\p{N}]", r"[\\p{N}]+"])
def test_pieces_have_the_ids_they_have_in_their_texts(digits, monkeypatch):
    monkeypatch.setattr(T, "SLOT_BITS", 6)
    monkeypatch.setattr(T, "KEPT_IDS", 3000)
    with open(FILE, encoding="utf-8") as file:
        vocabulary = file.read().replace(r"|[\\p{N}]|", f"|{digits}|")
    library, pieces, random = Tokenizer.from_str(vocabulary), T._Pieces(vocabulary), np.random.default_rng(5)
    for _ in range(40):
        texts = ["".join(PARTS[k] for k in random.integers(0, len(PARTS), random.integers(0, 12))) for _ in range(60)]
        for _, data, offsets in text_slices(pa.array(texts)):
            ids, counts = T.encode_texts(data, offsets, pieces)
        want = [[*e.ids, T.END_OF_TEXT] for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == want


def test_known_letters_are_not_encoded_again():
    with open(FILE, encoding="utf-8") as file:
        pieces = T._Pieces(file.read())
    seen, encode = [], pieces._encode
    pieces._encode = lambda texts: seen.extend(texts) or encode(texts)
    for text in ("cats, dogs", "(cats) 1234", "dogs... 4321 cats!", "cats'"):
        for _, data, offsets in text_slices(pa.array([text])):
            T.encode_texts(data, offsets, pieces)
    assert sorted(seen) == sorted(["cats", ",", "dogs", "(", ")", "1", "2", "3", "4", "...", "!", "'"])
