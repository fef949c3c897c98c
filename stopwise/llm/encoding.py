"""Encode whole texts with a saved tokenizer at dictionary speed.

Tokenizers that split texts into words, marks and white space before merging
never join symbols across a single space between two visible characters, nor
across a single line break, nor between a word and the marks after it. Each text
is therefore cut at such places, and every distinct piece is encoded once per
Python worker. The ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

#: Pieces in one generation of a Python worker's memory, which holds two.
REMEMBERED = 500_000

_WIDE_SPACE = re.compile(r"\s\s|\A\s|\s\Z")
_CUT = re.compile(r"(?<=\S)(?= \S)")
_LINE = re.compile(r"(?<=\S)\n(?=\S)")
#: Marks that end a word; an apostrophe may belong to it.
_MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def pieces(text: str) -> list[str]:
    """Cut a text before every single space between visible characters; joined, they are the text."""
    if _WIDE_SPACE.search(text):
        return _CUT.split(text)
    head, *rest = text.split(" ")
    return [head, *map(" ".__add__, rest)]


#: The letter that stands for each byte in the vocabulary of a byte-level tokenizer: its own where it is visible.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: chr(byte) for byte in _VISIBLE} | {byte: chr(256 + i) for i, byte in enumerate(x for x in range(256) if x not in _VISIBLE)}


class _WideSpace(Exception):
    """A space that has no visible character on one of its sides."""


class _Remembered(dict):
    """Piece that follows a space or a line break, written without it -> its ids as bytes.

    A full memory becomes the older generation, and the pieces that are still
    in use move back, so frequent ones are never encoded again.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype, before: str = " "):
        super().__init__()
        self.tokenizer, self.code, self.before, self.older = tokenizer, dtype.char, before, {}
        self.folds_case = self.ids(" A") == self.ids(" a")
        self.word_start = self._word_start()
        self.marks: dict[str, bytes] = {}
        if before == "\n" or self.ids("\na") == self.ids(" a"):
            self.lines = self
        else:
            self.lines = _Remembered(tokenizer, dtype, "\n")

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _WideSpace
        if "\n" in piece:
            head, *rest = _LINE.split(piece)
            if rest:
                return self[head] + b"".join(map(self.lines.__getitem__, rest))
        ids = self.older.get(piece)
        if ids is None:
            word = piece.rstrip(_MARKS)
            if word != piece and normalize("NFC", word.lower()).isalpha():
                ids = self[word] + self._marks(piece[len(word):])
            elif self.word_start is None or not piece.isalpha() or not (piece.isascii() or max(piece) <= "\xff"):
                ids = self.ids(self.before + piece)
            elif self.folds_case and not piece.islower():
                ids = self[piece.lower()]
            else:
                ids = self._merged(piece)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids

    def _word_start(self) -> str | None:
        """What the merges expect before a word of Latin-1 letters, or None where they alone don't give its ids.

        Nothing else changes such a word or cuts it, so its merges can be called directly, at a fraction of the time.
        """
        if any(token.content.isalpha() for token in self.tokenizer.get_added_tokens_decoder().values()):
            return None
        words = ["a", "the", "hello", "zqxjk", "theshrentation", "\xe9t\xe9", "stra\xdfen", "\xb5\xba\xff"]
        for self.word_start in ("", _BYTE_LETTERS[ord(" ")]):
            if all(self._merged(word) == self.ids(self.before + word) for word in words):
                return self.word_start
        return None

    def _merged(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array(self.code, [token.id for token in self.tokenizer.model.tokenize(self.word_start + word)]).tobytes()

    def _marks(self, marks: str) -> bytes:
        if len(marks) > 4:
            return self.ids(marks)
        if marks not in self.marks:
            self.marks[marks] = self.ids(marks)
        return self.marks[marks]

    def ids(self, text: str) -> bytes:
        return array(self.code, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class Encoder:
    """Encodes texts to little-endian ids, two bytes wide where the vocabulary allows it."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.dtype = id_type(tokenizer)
        self._known = _Remembered(tokenizer, self.dtype)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        known = self._known
        head, *rest = text.split(" ")
        if head and not head[-1].isspace():
            try:
                return known.ids(head) + b"".join(map(known.__getitem__, rest))
            except _WideSpace:
                pass
        head, *rest = _CUT.split(text)
        return known.ids(head) + b"".join(known.ids(piece) if piece[-1].isspace() else known[piece[1:]] for piece in rest)


def id_type(tokenizer: Tokenizer) -> np.dtype:
    return np.dtype("<u2" if tokenizer.get_vocab_size(with_added_tokens=True) <= 1 << 16 else "<u4")


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This Python worker's encoder for a tokenizer file; later tasks use what earlier ones learned."""
    if path not in _ENCODERS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]
