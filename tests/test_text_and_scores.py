"""Text rules, the term hash and the vote percentage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from basketry.functions.text import term_bucket, tokens
from basketry.operators.svd import truncated_svd


def murmur3_bytes(data: bytes, seed: int = 42) -> int:
    """32-bit Murmur3 where each trailing byte is mixed as its own sign-extended block."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed & 0xFFFFFFFF
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = mix_h(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[aligned:]:
        h = mix_h(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_term_bucket_is_murmur3(spark):
    words = ["milk", "eggs", "organic", "banana", "café", "日本", "a", "ab", "abc", "abcde", "x,y"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r.w: r.b for r in df.select("w", term_bucket(F.col("w"), 20).alias("b")).collect()}
    for w in words:
        assert got[w] == murmur3_bytes(w.encode("utf-8")) % 20


def test_tokens_split_on_ascii_white_space_only(spark):
    # U+00A0 is not a separator; tabs, newlines and vertical tabs are.
    text = "  Hello,\tWORLD\n\x0bnon break  x "
    got = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t")).alias("x")).first().x
    assert got == ["hello,", "world", "non break", "x"]


def test_svd_matches_numpy(spark):
    rng = np.random.default_rng(1)
    a = rng.integers(0, 30, size=(200, 4)).astype(float)
    df = spark.createDataFrame([([float(x) for x in r],) for r in a], "features array<double>")
    values, v = truncated_svd(df, "features", 4, rank=3)
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    assert np.allclose(values, s[:3], rtol=1e-9)
    for c in range(3):
        ref = vt[c] if vt[c][np.argmax(np.abs(vt[c]))] > 0 else -vt[c]
        assert np.allclose(v[:, c], ref, atol=1e-8)
