"""The memory of encoded words: splitting, what it keeps, and how large the BPE encoder grows."""

import os
import random

import pytest
import regex

from basketry.llm.bpe_transducer import BpeTransducer, read_ranks
from basketry.llm.word_cache import SPLIT, WordCache, split_words


def test_words_are_those_of_the_split_pattern():
    texts = [f"a{chr(i)}b {chr(i)} {chr(i)}1" for i in range(0x3100)]
    texts += ["", " ", "we'll  go\n\n on, it's 10² \t\n", "tail  ", "\x1c x", "'S d'or n°5 ½"]
    assert [split_words(x) for x in texts] == [regex.findall(SPLIT, x) for x in texts]


def test_a_full_memory_keeps_the_words_still_in_use():
    asked = []

    def encode(words):
        asked.extend(words)
        return [x.encode() for x in words]

    cache = WordCache(encode, limit=10)
    for i in range(100):
        assert cache([f"again w{chr(200 + i)}", "again again"]) == [f"again w{chr(200 + i)}".encode(), b"again again"]
    assert asked.count("again") == 1 and asked.count(" again") == 1
    assert len(cache.known) + len(cache.known.older) < 40


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_the_encoder_stays_small_over_many_new_words():
    transducer = BpeTransducer(read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    dice = random.Random(5)
    most = 0
    for _ in range(60_000):
        transducer.encode(bytes(dice.choices(b"abcdefghijklmnopqrstuvwxyz", k=12)))
        most = max(most, len(transducer.moves))
    assert 100_000 < most < 250_000
