"""Fast, exact encoding of whole texts with a public tokenizer file.

A byte-pair tokenizer splits a text into words and punctuation before it merges anything, so the ids
of a text are the ids of its space-separated chunks in a row. Natural text repeats its words, so each
distinct word is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from array import array

from marketfold.llm.worker import worker_state

CACHED_CHUNKS = 1_200_000
_PUNCTUATION = ".,;:!?|%&*$#"
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Chunks(dict):
    """Chunk of text -> its ids as little-endian unsigned 32-bit integers; emptied when it is full."""

    def __init__(self, encode, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = self[chunk] = self.encode(chunk)
        return ids


class TextEncoder:
    """Encodes texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)`` does.

    Works for tokenizers that cut between letters, punctuation and white space before merging, and
    either drop white space or attach one leading space to a word (``keeps_space``). It remembers
    ``cached`` chunks of each kind at most.
    """

    def __init__(self, path: str, cached: int = CACHED_CHUNKS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_space = self._whole("a b") != self._whole("a") + self._whole("b")
        self._normal = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self._normal_ascii = str.lower if self._normal("aB") == "ab" else str
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._merge = self.tokenizer.model.tokenize
        self._space = {"": "", " ": self._bytes.pre_tokenize_str(" ")[0][0]}
        self._letters: dict[int, str] = {}
        self._first = _Chunks(self._chunk, cached)
        self._rest = _Chunks(lambda chunk: self._chunk(chunk, " "), cached) if self.keeps_space else self._first

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, space: str, word: str) -> bytes:
        """Ids of a run of letters, with the space before it where the tokenizer keeps that."""
        if word.isascii():
            piece = self._space[space] + self._normal_ascii(word)
        else:
            letters = self._normal(word)
            if not letters.isalpha():
                return self._whole(space + word)
            for c in set(letters):
                if ord(c) not in self._letters:
                    self._letters[ord(c)] = self._bytes.pre_tokenize_str(c)[0][0]
            piece = self._space[space] + letters.translate(self._letters)
        return array("I", [token.id for token in self._merge(piece)]).tobytes()

    def _chunk(self, word: str, space: str = "") -> bytes:
        """Ids of a chunk: cut further at one line end or before closing punctuation, where possible."""
        if word.isalpha():
            return self._word(space, word)
        known = self._rest if space else self._first
        letters = word.rstrip(_PUNCTUATION)
        # A normal form that ends in a combining mark, as that of a dotted capital I, runs on into the punctuation.
        if letters.isalpha() and (letters.isascii() or self._normal(letters).isalpha()):
            return known[letters] + self._first[word[len(letters):]]
        line, end, more = word.partition("\n")
        if end and line and more and not line[-1].isspace() and not more[0].isspace():
            return known[line] + self._first[end] + self._first[more]
        return self._whole(space + word)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if not self.keeps_space:
            text = text.replace("\n", " ")
        # A run of spaces is one piece, so a text that has any is cut only at its single spaces.
        chunks = _SINGLE_SPACE.split(text) if self.keeps_space and "  " in text else text.split(" ")
        return self._first[chunks[0]] + b"".join(map(self._rest.__getitem__, chunks[1:]))


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per worker."""
    return worker_state(f"encoder {path}", lambda: TextEncoder(path))
