"""Texts in these tests are made up."""

import os
import random

import pytest
from tokenizers import Tokenizer

from changeloom.llm import tokens

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
PARTS = [*"aZé.,!$%&*#'\"()-3½٣İẞΣς一ﬁ́̇‍🙂|<>\\", " ", " ", "\n", "  ", "\t", " ", "\x00", "word", "Word", "İ.",
         "it's", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "<|end"]


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_those_of_the_plain_call(name, monkeypatch):
    monkeypatch.setattr(tokens, "GENERATION", 200)
    path, pick = os.path.join(os.environ["TOKENIZER_DIR"], name), random.Random(6)
    texts = ["".join(pick.choices(PARTS, k=pick.randrange(12))) for _ in range(20_000)]
    texts += [f"{a}{b}{c}" for a in PARTS for b in PARTS for c in PARTS[:12]] + ["a <|endoftext|> b", "Diyarbakİ. x", None]
    plain, own = Tokenizer.from_file(path), tokens.TextEncoder(path)
    want = [e.ids for e in plain.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
    for at in range(0, len(texts), 500):
        found = [ids.tolist() for ids in own.encode(texts[at:at + 500])]
        wrong = [(t, f, w) for t, f, w in zip(texts[at:at + 500], found, want[at:at + 500]) if f != w]
        assert not wrong, wrong[:3]


def test_reserved_words_may_count_as_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], FILES[0])
    as_text, as_id = (tokens.TextEncoder(path, plain).encode(["<|endoftext|>"])[0].tolist() for plain in (True, False))
    assert as_id == [50256] and len(as_text) > 1
