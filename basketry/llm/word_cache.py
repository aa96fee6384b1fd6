"""Encoding texts word by word with a memory of words already encoded.

Byte-level tokenizers encode every match of their split pattern separately, and the same
words come again and again, so an encoder only has to work once per distinct word.
"""

from __future__ import annotations

import gc
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import regex

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Python's own, faster expressions sort these characters into letters, digits and white space
# as SPLIT does. Texts of western languages seldom hold others.
WESTERN = r"\t-\r -\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027"
WESTERN_SPLIT = r" ?[^\W\d_]+| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
_western_only = re.compile(f"[{WESTERN}]*").fullmatch
_split_western = re.compile(WESTERN_SPLIT).findall
_split = regex.compile(SPLIT).findall


def split_words(text: str) -> list[str]:
    """All matches of SPLIT, in order."""
    return _split_western(text) if _western_only(text) else _split(text)


@contextmanager
def no_cycle_search() -> Iterator[None]:
    """Pause Python's cycle collector while large tables of plain tuples grow."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class _Words(dict):
    """Ids by word. A word that is not known yet gives an empty slot, listed in `new`."""

    def __init__(self, older: dict[str, bytes]):
        self.older = older
        self.new: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytes | bytearray:
        ids = self.older.get(word)
        if ids is not None:
            self[word] = ids
            return ids
        return self.new.setdefault(word, bytearray())


class WordCache:
    """Encodes texts to little-endian 32-bit ids, remembering up to about twice `limit` words.

    `encode` turns a list of words into a list of id bytes. After every `limit` words a new
    memory is begun, which takes over the words of the last one that are met again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self.known = _Words({})

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > self.limit:
            self.known = _Words(dict(self.known))
        known = self.known
        known.new = {}
        with no_cycle_search():
            parts = [list(map(known.__getitem__, split_words(text))) for text in texts]
            for (word, slot), ids in zip(known.new.items(), self.encode(list(known.new))):
                slot += ids
                known[word] = ids
            return [b"".join(x) for x in parts]
