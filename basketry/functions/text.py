"""Column expressions for text: white-space rules, tokens and hashed term buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for every text rule: space, tab, line feed, carriage return,
# form feed and vertical tab. Other Unicode spaces are ordinary characters.
WS_CLASS = "[ \\t\\n\\r\\f\\x0B]"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+\\z", "")


def squeeze_ws(c: Column) -> Column:
    """Trim and turn every inner run of white space into one blank."""
    return strip_ws(F.regexp_replace(c, f"{WS_CLASS}+", " "))


def tokens(c: Column) -> Column:
    """Lower-cased tokens split on runs of white space, empty tokens dropped.

    Punctuation stays part of a token; there are no stop words or stemming.
    NULL text gives an empty array.
    """
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), f"{WS_CLASS}+")
    return F.filter(parts, lambda t: F.length(t) > 0)


def term_bucket(token: Column, num_buckets: int) -> Column:
    """Hashed term index: 32-bit Murmur3 (seed 42) of the UTF-8 token, non-negative mod n.

    Spark's ``hash`` is that function, with each trailing byte mixed as its own
    sign-extended block, which is also the hashing the original text model used.
    """
    return F.pmod(F.hash(token), F.lit(num_buckets)).cast("int")
