"""Tokenizing word by word with a ``tokenizers`` file that drops white space.

Such a tokenizer treats every white-space separated word on its own, so a
text's tokens are those of its words in order.  Words repeat, and a process
that remembers the tokens of words it has met tokenizes text many times faster
than the library does text by text, with the same result.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Words remembered per process before it starts anew; bounds its memory.
MEMO_WORDS = 500_000

# White space that every tokenizer of this kind drops.  Other white space
# stays inside a word here, and its tokenizer drops it there.
_WORD = re.compile(r"[^ \t\n\r\x0b\x0c]+")
_CONTROLS = re.compile(r"[\x1c-\x1f]")
# Characters that are in composed form and have a one-letter lower case.
_PLAIN = re.compile(r"[\x00-įı-˿]*")


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def split_words(text: str) -> list[str]:
    """Split at white space; control characters that Python also takes for white space stay in words."""
    return _WORD.findall(text) if _CONTROLS.search(text) else text.split()


def read_spec(path: str) -> str:
    """Read a tokenizer file on the driver; tasks get its text, so executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    parts = json.loads(spec)
    steps = [x["type"] for x in parts["normalizer"]["normalizers"]]
    splits = [x["type"] for x in parts["pre_tokenizer"]["pretokenizers"]]
    if steps != ["NFC", "Replace", "Lowercase"] or splits != ["Split", "ByteLevel"] or parts["model"]["type"] != "BPE":
        raise ValueError(f"{path} doesn't describe a lower-casing tokenizer that drops white space")
    return spec


class Memo(dict):
    """A dictionary that works out missing values and starts anew once it is full."""

    def __init__(self, work: Callable, limit: int = MEMO_WORDS):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, key):
        value = self.work(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordPieces:
    """Normalizes a word and splits it into the pieces within which tokens are merged."""

    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        parts = json.loads(spec)
        self.model = parts["model"]
        self.special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._letters = _byte_letters()
        # Most words are letters with a mark at most, which this kind of tokenizer parts from them.
        parted = all(self._split.findall("ab" + mark) == ["ab", *mark] for mark in ("", *",.;:!?"))
        self._simple = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.;:!?]?)" if parted else "(?!)")

    def pieces(self, word: str) -> list[str]:
        """Pieces in byte letters; a special token inside the word is a piece of its own, with its own text."""
        if simple := self._simple.fullmatch(word):
            letters, mark = simple.groups()
            letters = letters.lower()
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(self._letters)
            return [letters, mark] if mark else [letters]
        if self._special and "<" in word and self._special.search(word):
            found = []
            for part in self._special.split(word):
                found += [part] if part in self.special else self._pieces(part)
            return found
        return self._pieces(word)

    def _pieces(self, word: str) -> list[str]:
        low = word.lower() if _PLAIN.fullmatch(word) else self.tokenizer.normalizer.normalize_str(word)
        return [x.encode().decode("latin-1").translate(self._letters) for x in self._split.findall(low)]


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers."""

    def __init__(self, spec: str):
        self._splitter = WordPieces(spec)
        self._model = self._splitter.tokenizer.model
        self._of_piece = Memo(self._piece_ids)
        self._of_word = Memo(self._word_ids)

    def _piece_ids(self, piece: str) -> bytes:
        special = self._splitter.special.get(piece)
        ids = [special] if special is not None else [x.id for x in self._model.tokenize(piece)]
        return array("I", ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        return b"".join([self._of_piece[x] for x in self._splitter.pieces(word)])

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self._of_word.__getitem__, split_words(text or "")))


@lru_cache(maxsize=2)
def encoder(spec: str) -> WordEncoder:
    """One encoder per process, kept with its remembered words from task to task."""
    return WordEncoder(spec)
