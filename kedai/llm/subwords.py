"""Subword ids of text columns by a public tokenizer's vocabulary file."""

from __future__ import annotations

import os
import re
import string
import unicodedata
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 300_000
MARKS = string.punctuation.encode()
#: How the vocabularies part a word of ASCII characters.
PIECES = re.compile(rb"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^a-z0-9]+")
_PROBES = ("the", "Été", "straße,", "words.%%%", "AN!!", "a.b-10", "it's--'re''s")


def vocabulary_path(name: str = VOCABULARY) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def encoder(path: str) -> "SubwordEncoder":
    """One encoder for all tasks of a Python worker."""
    return SubwordEncoder(path)


class _Rows(dict):
    """Numbers the keys that are looked up, each of which stands for a row of numbers; ``new`` has those without one yet."""

    def __init__(self):
        self.new: list[bytes] = []
        self._starts, self._flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def __missing__(self, key: bytes) -> int:
        self[key] = number = len(self)
        self.new.append(key)
        return number

    def numbers(self, keys: Sequence[Sequence[bytes]]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, chain.from_iterable(keys)), np.int64, sum(map(len, keys)))

    def add(self, lengths: list[int], flat: np.ndarray) -> None:
        """The rows of the new keys."""
        self._starts = np.concatenate((self._starts, self._starts[-1] + np.cumsum(lengths, dtype=np.int64)))
        self._flat = np.concatenate((self._flat, flat.astype(np.int32)))
        self.new = []

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of these keys one after another, and where each begins (one more at the end)."""
        lengths = self._starts[numbers + 1] - self._starts[numbers]
        ends = np.r_[0, np.cumsum(lengths)]
        return self._flat[np.arange(ends[-1]) + np.repeat(self._starts[numbers] - ends[:-1], lengths)], ends


class SubwordEncoder:
    """Encodes texts word by word and remembers the words' pieces and the pieces' ids.

    For vocabularies that ignore case, never join text across ASCII white
    space and drop it, which gives the same ids as encoding the whole text.
    Special tokens do depend on case, so texts that may hold one stay whole.
    Pieces made of letters go straight to the merge table; the tokenizer's
    full path takes all others.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._bytes = _ByteLetters()
        self._special = [t.content.encode().lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._direct = True
        self._forget()
        self._direct = all(self.encode([p])[0].tolist() == self._whole(p) for p in _PROBES)
        self._forget()

    def _forget(self) -> None:
        self._words, self._pieces = _Rows(), _Rows()

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _is_plain(self, letters: str) -> bool:
        return (self._direct and letters.isalpha() and "σ" not in letters and "ς" not in letters
                and (letters.isascii() or unicodedata.is_normalized("NFC", letters)))

    def _parted(self, word: bytes) -> Sequence[bytes]:
        if not self._direct or word.startswith(b"\n"):
            return (word,)
        if word.isascii():
            return PIECES.findall(word)
        letters = word.rstrip(MARKS)
        return (letters, word[len(letters):]) if len(letters) < len(word) and self._is_plain(letters.decode().lower()) else (word,)

    def _piece(self, piece: str) -> list[int]:
        letters = piece.lower()
        if not self._is_plain(letters):
            return self._whole(piece)
        return [t.id for t in self._merge(letters if letters.isascii() else letters.translate(self._bytes))]

    def _split(self, text: bytes) -> list[bytes]:
        """The words of a text; one that may hold a special token stays whole, after a line feed, which no word has."""
        lower = text.lower()
        return [b"\n" + text] if any(s in lower for s in self._special) else lower.split()

    def _learn(self) -> None:
        """Find the new words' pieces, and the new pieces' ids. No list for each word is kept, which the garbage collector would go through."""
        pieces, lengths = [], []
        for word in self._words.new:
            if word.isalpha():
                pieces.append(word)
                lengths.append(1)
            else:
                parts = self._parted(word)
                pieces += parts
                lengths.append(len(parts))
        self._words.add(lengths, self._pieces.numbers([pieces]))
        ids, lengths = [], []
        for piece in self._pieces.new:
            found = self._piece(piece.decode())
            ids += found
            lengths.append(len(found))
        self._pieces.add(lengths, np.array(ids, np.int32))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and each text's first position among them (one more at the end)."""
        if max(len(self._words), len(self._pieces)) > REMEMBERED:
            self._forget()
        split = [self._split((t or "").encode()) for t in texts]
        words = self._words.numbers(split)
        self._learn()
        pieces, word_ends = self._words.joined(words)
        ids, ends = self._pieces.joined(pieces)
        return ids, ends[word_ends[np.r_[0, np.cumsum([len(w) for w in split], dtype=np.int64)]]]


class _ByteLetters(dict):
    """For ``str.translate``: a letter's bytes as byte-level vocabularies write them."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]
