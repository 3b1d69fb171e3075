"""Packed pieces put back together give every document's tokens; little padding is needed."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tradeflow.llm import packing
from tradeflow.llm.packing import ChunkTokenizer, combinations, non_negative_least_squares, pack_documents, pack_lengths

ODD_TEXTS = [
    "", " ", "It's a Test, isn't it?!", "'tis ''s word's", "(quoted) -- A!! b&&& ...", "<|endoftext|> and <|startoftext|>x", "a\x1cb \x1d!\x1f!",
    "ΟΔΟΣ İstanbul ÅNGSTRÖM é Å", "x y\u0085z w", "123 4.5e6 ½ ² Ⅷ", "日本語 テスト", "word, Word. WORD; word", "a" * 5000,
    "BELEDİYESİ, CUMHURİYETİ. (İ) Iİ!",
]


def test_remembered_chunks_give_the_tokenizers_own_ids(tokenizer_path, monkeypatch):
    monkeypatch.setattr(packing, "MEMO_CHUNKS", 6)
    fast, plain = ChunkTokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    for text in ODD_TEXTS * 2:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("n", [0, 1, 3, 200, 3000])
def test_every_token_lies_in_one_piece(n):
    lengths = np.minimum(30000, np.random.default_rng(n).lognormal(6.5, 1.2, n).astype(int) + 1)
    sequences = pack_lengths(lengths)
    pieces = defaultdict(list)
    padding = 0
    for sequence in sequences:
        size = sum(length for _, _, length in sequence)
        assert 0 < size <= 4096
        padding += 0 if size & (size - 1) == 0 else 4096 - size
        for document, start, length in sequence:
            pieces[document].append((start, length))
    for document, own in pieces.items():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [start for start, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] == lengths[document]
    assert len(pieces) == n
    assert padding <= 0.01 * lengths.sum()


def test_least_squares_finds_an_exact_plan():
    patterns = combinations(8, 3)
    assert (np.arange(1, 9) @ patterns == 8).all()
    wanted = np.zeros(patterns.shape[1])
    wanted[[0, 3, 5]] = [4, 7, 2]
    found = non_negative_least_squares(patterns, patterns @ wanted)
    assert (found >= 0).all() and np.allclose(patterns @ found, patterns @ wanted)


def test_documents_round_trip(spark, texts, tokenizer_path):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, None])] + [(None, "no id")]
    packed = pack_documents(texts(rows), tokenizer_path).collect()
    plain = Tokenizer.from_file(tokenizer_path)
    ids = {i: np.array((plain.encode(t, add_special_tokens=False).ids if t else []) + [2], "<u4") for i, t in rows}
    covered = defaultdict(int)
    for r in packed:
        own = ids[r.doc_id]
        assert r.doc_tokens == len(own) and zlib.crc32(own[r.start : r.start + r.length].tobytes()) == r.ids_crc32
        covered[r.doc_id] += r.length
    assert covered == {i: len(own) for i, own in ids.items()}
    assert pack_documents(texts([]), tokenizer_path).count() == 0
