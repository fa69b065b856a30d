"""Encodes texts with a byte-level tokenizer, each distinct word once.

A byte-level tokenizer's split pattern starts a new piece at a single space
between words, so the ids of a text are those of its space-separated words,
each with its space, one after the other. Texts in which that doesn't hold
(three white-space characters in a row around a space, or special strings) are
encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

WIDE_SPACE = re.compile(r"\s \s")
#: Places inside a word where a piece always ends: a letter before punctuation
#: or a line end, and a single line end before a letter.
LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
BORDER = re.compile(rf"(?<={LETTER})(?=[.,;:!?\n])|(?<=\S\n)(?={LETTER})")
KEPT_WORDS = 2_000_000
KEPT_CHARS = 40


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def pack(ids: list[int]) -> bytes:
    """Little-endian unsigned 32-bit ids."""
    return array("I", ids).tobytes()


class WordEncoder:
    """Keeps the ids of words seen before: ``words`` with the space before
    them, ``inner`` those that follow another piece. Both begin anew when they
    hold more than ``KEPT_WORDS``."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words: dict[str, bytes] = {}
        self.inner: dict[str, bytes] = {}
        self.long: list[str] = []  # those too long to be kept for the next texts

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [pack(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: set[str]) -> None:
        joined = [(w, BORDER.split(w)) for w in new if not w.isalpha()]
        joined = [(w, p) for w, p in joined if len(p) > 1 and p[0]]
        whole = new.difference(w for w, _ in joined).union(p[0] for _, p in joined).difference(self.words)
        inner = {x for _, p in joined for x in p[1:]}.difference(self.inner)
        for store, some, space in ((self.words, list(whole), " "), (self.inner, list(inner), "")):
            for i in range(0, len(some), 5000):
                store.update(zip(some[i : i + 5000], self._whole([space + w for w in some[i : i + 5000]])))
        self.long = [w for w in (*new, *whole, *inner) if len(w) > KEPT_CHARS]
        for w, p in joined:
            self.words[w] = b"".join([self.words[p[0]], *map(self.inner.__getitem__, p[1:])])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed bytes, equal to the tokenizer's own."""
        odd = [bool(WIDE_SPACE.search(t) or self.special and self.special.search(t)) for t in texts]
        parts = [None if o else t.split(" ") for t, o in zip(texts, odd)]
        if len(self.words) + len(self.inner) > KEPT_WORDS:
            self.words.clear()
            self.inner.clear()
        new = {w for p in parts if p for w in p[1:]}.difference(self.words)
        self._learn(new)
        first = iter(self._whole([t if p is None else p[0] for t, p in zip(texts, parts)]))
        get = self.words.__getitem__
        out = [next(first) + (b"".join(map(get, p[1:])) if p else b"") for p in parts]
        for store in (self.words, self.inner):
            for w in self.long:
                store.pop(w, None)
        return out


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each file and Python worker."""
    return WordEncoder(path)
