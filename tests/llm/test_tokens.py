"""Token ids of random texts against the tokenizers as they are."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from churnwise.llm import tokens
from churnwise.llm.tokens import PieceEncoder, encoder

PIECES = ["a", "İ", "BELEDİYESİ", "é", "é", "ß", "Ŭ", "ı", "'s", "'", ".", ",", "!?", "-", "_", " ", "  ", "\n", "\t", "\xa0", "7", "12",
          "日本", "か", "🙂", "‍", "ﬁ", "Ω", "ж", "̇", "ǅ", "the", "The", "Größe", "<|endoftext|>", "　", "\x00", "ſ", "Å"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_random_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, fast, pick = Tokenizer.from_file(path), encoder(path), random.Random(11)
    texts = ["".join(pick.choices(PIECES, k=pick.randint(1, 9))) for _ in range(40_000)]
    wrong = [t for t, e in zip(texts, plain.encode_batch(texts, add_special_tokens=False)) if fast.ids(t).tolist() != e.ids]
    assert not wrong, wrong[:5]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_many_texts_at_once(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 2000)
    plain, fast, pick = Tokenizer.from_file(path), PieceEncoder(path), random.Random(12)
    pieces = [*PIECES, "h\u0331", "H\u0331", "=\u0338", "\x1c", "\x85", "\v", "\r\n", "'S", "x" * 70, "Straße.", "(a-b)"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 9))) for _ in range(20_000)] + [None, "", " "]
    # Names of special tokens are rare, so most groups have none.
    texts = [t and (t if k % 900 == 0 else t.replace("<|endoftext|>", "<|")) for k, t in enumerate(texts)]
    want = [[*e.ids, 1] for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    whole = pa.array(texts)
    for at in range(0, len(texts), 300):
        ids, starts = fast.ids_of_all(whole[at:at + 300], 1)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == want[at:at + 300]


def test_a_word_is_encoded_once_whatever_surrounds_it(monkeypatch):
    fast, encoded = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), []
    plain = fast._encode_word
    monkeypatch.setattr(fast, "_encode_word", lambda word: encoded.append(word) or plain(word))
    for text in ["rivers, (rivers) rivers.\nrivers", "rivers! $rivers$\trivers;"]:
        fast.ids_of_all(pa.array([text]), 1)
    assert encoded == ["rivers"]
