"""Remove lines that many documents repeat, such as menus, banners and legal notes.

Lines are exploded with their position and compared by a 128-bit hash of their normalised
form, so only hashes, ids and positions are counted and joined. The texts move once, to meet
the positions that they lose, and are put together again from the other positions.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.sources.tables import materialize

BLANKS = " \t\n\v\f\r"


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Drop every line found in at least `min_docs` documents, except in the largest id holding it.

    Lines are cut at line feeds and count as equal if they differ only in the case of A-Z and in
    white space at their ends; lines of fewer than `min_chars` characters between those ends
    always stay. Returns id, text (the lines that stay, joined by line feeds), n_lines (before
    dropping) and n_dropped.

    A null or empty text is one empty line, and a document that loses all lines has an empty
    text. A line repeated within a document counts once there, and all its places go or stay
    together. Rows that repeat an id count as one document; each is returned. Texts of any
    length are read whole. An empty table gives an empty result. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Rows may repeat an id with another text, whose lines stand elsewhere.
    texts = texts.withColumn("version", F.xxhash64("text"))
    line = F.btrim("line", F.lit(BLANKS))
    key = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    # Hashes from two seeds, as one of 64 bits meets by chance among billions of lines.
    places = materialize(
        texts.select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .where(F.length(line) >= min_chars)
        .select("id", "version", "place", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("second_hash")),
        "line-places")
    # Written first, so that the join can split the places of a line that very many documents hold.
    common = materialize(
        places.groupBy("hash", "second_hash").agg(F.countDistinct("id").alias("documents"), F.max("id").alias("last"))
        .where(F.col("documents") >= min_docs).select("hash", "second_hash", "last"), "common-lines")
    lost = (places.join(common, ["hash", "second_hash"]).where("id < last")
            .groupBy("id", "version").agg(F.collect_set("place").alias("lost")))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, place: ~F.array_contains("lost", place))
    return texts.join(lost, ["id", "version"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("lost").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias(text_col),
        F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"))
