"""Token ids of whole texts, from the tokenizer files of the ``tokenizers`` library.

Encoding is the costliest step of a corpus job, and most words repeat. A text
is therefore cut at single blanks and line ends between words, where no token
of the supported pre-tokenizers reaches across, and each distinct piece is
encoded once per Python worker. Texts with any other white space go through the
tokenizer whole, so the ids always equal those of the plain call.
"""

from __future__ import annotations

import os
import re
from array import array
from itertools import chain

import numpy as np

#: The id appended to every document.
END_ID = 2

#: Pieces of a generation. A worker remembers two: the one it fills, and the one before, whose pieces move on when used.
GENERATION = 700_000

#: White space other than single blanks and line ends, and the mark the cutter uses.
_OTHER_SPACE = re.compile("[\x00\t\x0b-\x0d\x1c-\x1f\x85\xa0  -     　]")
_RUNS = ("  ", "\n\n", " \n", "\n ")

#: Marks that end a word and are tokens of their own after a letter or digit.
_MARKS = tuple(".,!$%&*#")


class TextEncoder:
    """Encodes texts with one tokenizer file.

    Reserved words in a text get their own ids, as in the plain call, or count as plain
    text with ``reserved_as_text``.
    """

    def __init__(self, path: str, reserved_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = reserved_as_text
        reserved = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._reserved = re.compile("|".join(map(re.escape, reserved)), re.IGNORECASE) if reserved else None
        self._code = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self._keeps_space = bool(self._plain(["\n"])[0])
        self._marks = dict(zip(_MARKS, (array(self._code, x).tobytes() for x in self._plain(list(_MARKS)))))
        self._pieces: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str] | None:
        """The pieces of a text, or None where it has to be encoded whole."""
        if (not text or text[0] in " \n" or text[-1] in " \n" or any(run in text for run in _RUNS)
                or _OTHER_SPACE.search(text) or self._reserved and self._reserved.search(text)):
            return None
        if self._keeps_space:
            return text.replace("\n", "\x00\n\x00").replace(" ", "\x00 ").split("\x00")
        return text.replace("\n", " ").split(" ")

    def _learn(self, new: set[str]) -> None:
        """Encode pieces that are not remembered; a word with a mark after it is the word's ids and the mark's."""
        known, older, marked, bare = self._pieces, self._older, [], set()
        for piece in new:
            if piece in older:
                known[piece] = older[piece]
            # The tokenizer may write a word's last letter as several characters, and a mark joins all but letters and digits.
            elif piece[-1] in self._marks and piece[-2:-1].lower()[-1:].isalnum():
                marked.append(piece)
                if piece[:-1] not in known:
                    bare.add(piece[:-1])
            else:
                bare.add(piece)
        words = list(bare)
        known.update(zip(words, (array(self._code, x).tobytes() for x in self._plain(words))))
        for piece in marked:
            known[piece] = known[piece[:-1]] + self._marks[piece[-1]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text as little-endian unsigned 32-bit arrays; null counts as empty."""
        cut = [self._cut(t) if t else [] for t in texts]
        words = set(chain.from_iterable(p for p in cut if p))
        if len(self._pieces) > GENERATION:
            self._older, self._pieces = self._pieces, {}
        self._learn(words.difference(self._pieces))
        get = self._pieces.__getitem__
        out = []
        for text, pieces in zip(texts, cut):
            if pieces is None:
                out.append(np.array(self._plain([text])[0], dtype="<u4"))
            else:
                out.append(np.frombuffer(b"".join(map(get, pieces)), dtype=self._code).astype("<u4"))
        return out


_ENCODERS: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder of a tokenizer file, made once per process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]


def encode_documents(path: str, texts: list[str | None]) -> list[np.ndarray]:
    """Ids of each document with the end id appended."""
    return [np.append(ids, np.uint32(END_ID)).astype("<u4") for ids in encoder(path).encode(texts)]
