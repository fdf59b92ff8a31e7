"""Tokenize whole texts, encoding each distinct word once.

Pre-tokenized BPE never merges across a space that stands before a visible character, nor between a word's letters and
the punctuation after it. So the ids of a text are the ids of its pieces in order. Most pieces of a corpus repeat, and
looking them up costs far less than encoding them. An unseen word of letters alone goes straight to the tokenizer's model,
since splitting it first would cost more than encoding it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from struct import pack
from unicodedata import is_normalized

import numpy as np

#: A space that starts a new piece: the next character is visible to every definition of white space.
PIECE_START = re.compile(r" (?=[^\s\x85\u180e\u200b\ufeff])")
#: Punctuation that can be cut from the end of a word. An apostrophe can't: it may start a contraction.
TAIL = '.,;:!?%&$#*|)"-'
#: Bytes of memory for each of the two generations of pieces that a Python worker keeps. When the young one is full, it
#: replaces the old one. So memory stays bounded, and pieces in use stay. A piece takes about so much besides its contents.
KEPT_BYTES, PIECE_BYTES = 160 << 20, 190
#: Longer words are rare, and keeping them would cost much memory.
KEPT_LENGTH = 48


class Letters(dict):
    """What a tokenizer's model gets for each letter's code point; a space where the letter doesn't stay in its word."""

    def __init__(self, tokenizer):
        super().__init__()
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def split(self, text: str) -> list[str]:
        normal = self.normalizer.normalize_str(text) if self.normalizer else text
        return [piece for piece, _ in self.splitter.pre_tokenize_str(normal)]

    def __missing__(self, code: int) -> str:
        pieces = self.split(f"a{chr(code)}a")
        self[code] = pieces[0][1:-1] if len(pieces) == 1 else " "
        return self[code]


class PieceEncoder(dict):
    """Maps the text after a space to its ids, as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.old: dict[str, bytes] = {}
        self.size = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = Letters(self.tokenizer)
        self.space = self.letters.split(" a")[0][:-1]
        self.line_end = self.whole("\n")
        self.short_tail = lru_cache(maxsize=100_000)(self.unseen_tail)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def word(self, text: str, before: str) -> bytes | None:
        """The ids of a word with punctuation after it, if it has letters alone; other signs may merge with the tail."""
        word = text.rstrip(TAIL)
        if not word.isalpha() or not (word.isascii() or is_normalized("NFC", word)):
            return None
        letters = word.translate(self.letters)
        if " " in letters:
            return None
        ids = [token.id for token in self.model.tokenize(before + letters)]
        found = pack(f"<{len(ids)}I", *ids)
        return found if len(word) == len(text) else found + self.tail(text[len(word) :])

    def unseen_tail(self, text: str) -> bytes:
        after_line = self.word(text[1:], "") if text[0] == "\n" else None
        return self.whole(text) if after_line is None else self.line_end + after_line

    def tail(self, text: str) -> bytes:
        """The ids of what follows a word: punctuation, or the end of a line and what comes after it."""
        return self.short_tail(text) if len(text) <= KEPT_LENGTH else self.unseen_tail(text)

    def keep(self, piece: str, ids: bytes) -> None:
        if self.size > KEPT_BYTES:
            self.old = dict(self)
            self.clear()
            self.size = 0
        self[piece] = ids
        self.size += PIECE_BYTES + 2 * len(piece) + len(ids)

    def __missing__(self, piece: str) -> bytes:
        ids = self.old.get(piece)
        if ids is None:
            ids = self.word(piece, self.space)
        if ids is None:
            if not PIECE_START.match(" " + piece[:1]):
                raise ValueError("white space at the start of a piece")
            line = piece.find("\n")
            if line > 0 and not piece[line - 1].isspace() and PIECE_START.match(" " + piece[line + 1 : line + 2]):
                return self[piece[:line]] + self.tail(piece[line:])  # a single line end between visible characters
            ids = self.whole(" " + piece)
        if len(piece) <= KEPT_LENGTH:
            self.keep(piece, ids)
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text, without added special tokens; null counts as empty."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return self.whole(text)
        first, *parts = text.split(" ")
        try:
            ids = list(map(self.__getitem__, parts))
        except ValueError:
            first, *parts = PIECE_START.split(text)
            ids = map(self.__getitem__, parts)
        return self.whole(first) + b"".join(ids)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each file and Python worker."""
    return PieceEncoder(path)
