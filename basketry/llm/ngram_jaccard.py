"""Groups of near-duplicate texts: an exact set-similarity join over word shingles.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in at most h
elements. The hash universe is cut into more than h segments, so at least one segment is
untouched by the differences, and two similar texts share the key of that segment. h and the
number of segments follow the size band. Segments may be empty for a text and carry no key
then; a few spare segments, allotted by the keys they cost against the keys they save, make
up for it, and the rare text with more empty segments than that also gets the keys of all
one-deletion neighbours of its segments.

Near copies mostly agree in their smallest or largest shingle hash, so each text is first compared
with one other text that has the same one. That links nearly all members of a family with about two
comparisons a member; the keys then find every pair that is left.

Every set also has a sketch of 256 bits, each the parity of the shingles that fall on it. Two
sketches differ in at most as many bits as the sets differ in shingles, so a pair whose sketches
differ more than the threshold allows is dropped before its texts are read.

Texts that are linked already, through any others, are not compared again. Under one key, all
texts not linked yet are compared with each other if that makes at most SMALL_GROUP partners a
text on average. Otherwise each is compared with the smallest set among them, the centre. If two of them are similar and share no shingle outside the centre,
both are similar to the centre, and so linked. Any other similar pair shares a shingle outside
it, which becomes the key of the next level. Keys are taken from the rarest shingles first, so
a passage that many texts quote seldom becomes one; any common order finds every pair. A family
of thousands of edited copies soon forms one component, which closes its keys. Shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.words import distinct_sorted, mix, shingles, text_chunks, word_hashes, word_spans
from basketry.sources.tables import materialize

BAND_RATIO = 1.3
MAX_SIZE = 1 << 40
BROADCAST_IDS = 500_000
SMALL_GROUP = 200
PAIRS_AT_ONCE = 1000
FREQUENT_SHINGLES = 200_000
SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]
U = np.uint64


@lru_cache
def size_bands(num: int, den: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(largest set size, segments, spare segments) of each band for similarity num/den.

    A set's similar partners lie in its own band or the next.
    """
    tops = [1]
    while tops[-1] < MAX_SIZE:
        tops.append(max(tops[-1] + 1, int(tops[-1] * BAND_RATIO), tops[-1] * den // num))
    segments, spares = [], []
    for top in tops:
        errors = (den - num) * 2 * top // (den + num)

        def keys(spare: int) -> float:
            """Expected keys of one of the band's smaller texts, deletion neighbours included."""
            count, size = errors + 1 + spare, top * num / (den * BAND_RATIO)
            empty = count * (1 - 1 / count) ** size if count > 1 else 0.0
            if empty < 30:
                fits = sum(math.exp(-empty) * empty ** i / math.factorial(i) for i in range(min(spare, 90) + 1))
            else:
                fits = (1 + math.erf((spare + 0.5 - empty) / math.sqrt(2 * empty))) / 2
            return count + (1 - fits) * (size + count)

        spare = min({*range(12), *(errors * i // 60 for i in range(60))}, key=keys)
        segments.append(errors + 1 + spare)
        spares.append(spare)
    return np.array(tops), np.array(segments), np.array(spares)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, sorted distinct shingles, row bounds) for chunks of a text column."""
    for row, data, offsets in text_chunks(column):
        start, end, bounds = word_spans(data, offsets)
        yield row, *distinct_sorted(*shingles(word_hashes(data, start, end), bounds, width))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate((np.zeros(1, U), np.cumsum(values, dtype=U)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _extremes(values: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
    """The smallest and the largest value of each row, null if it has none."""
    empty = bounds[1:] == bounds[:-1]
    padded = np.append(values, U(0)).view(np.int64)
    return [pa.array(padded[bounds[:-1]], mask=empty), pa.array(padded[np.maximum(bounds[1:] - 1, 0)], mask=empty)]


def sketches(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Parities of each row's values by their last eight bits, as four columns of 64 bits."""
    rows, width = len(bounds) - 1, 64 * len(SKETCH)
    place = np.repeat(np.arange(rows), np.diff(bounds)) * width + (values % U(width)).astype(np.int64)
    odd = np.bincount(place, minlength=rows * width) & 1
    return list(np.packbits(odd.astype(bool)).view(np.int64).reshape(rows, len(SKETCH)).T)


def _may_link(num: int, den: int) -> Column:
    """Whether sizes and sketches of id and centre leave room for a similarity of num/den."""
    differing = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"centre_{c}"))) for c in SKETCH)
    return ((F.least("size", "centre_size") * den >= F.greatest("size", "centre_size") * num)
            & (differing * (den + num) <= (F.col("size") + F.col("centre_size")) * (den - num)))


def segment_keys(values: np.ndarray, bounds: np.ndarray, num: int, den: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every segment key of the sets of one chunk."""
    tops, segments, spares = size_bands(num, den)
    sizes = np.diff(bounds)
    own = np.searchsorted(tops, sizes)
    rows_out, keys_out = [], []
    for step in (0, 1):
        band = own + step
        used = (sizes > 0) & ((step == 0) | (sizes * den // num > tops[own]))
        row = np.repeat(np.arange(len(sizes)), sizes)
        chosen = used[row]
        row, value = row[chosen], values[chosen]
        if not len(row):
            continue
        count = segments[band]
        # Values are sorted, so each segment of a row is one run.
        segment = ((value >> U(32)) * count[row].astype(U)) >> U(32)
        place = (row.astype(U) << U(32)) | segment
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        length = np.diff(np.append(first, len(place)))
        tag = mix(segment * U(0x9E3779B97F4A7C15) + band[row].astype(U))
        total = np.add.reduceat(value, first)
        rows_out.append(row[first])
        keys_out.append(mix(total + tag[first]))

        filled = np.bincount(row[first], minlength=len(sizes))
        sparse = used & (count - filled > spares[band])
        if sparse.any():
            near = sparse[row]
            of = np.repeat(np.arange(len(first)), length)
            rest = near & (length[of] > 1)
            rows_out += [row[first][sparse[row[first]]], row[rest]]
            keys_out += [mix(~(total + tag[first])[sparse[row[first]]]), mix(~(total[of] - value + tag)[rest])]
            # With most segments empty or single, not even neighbours are certain to meet.
            errors = count - 1 - spares[band]
            full = np.bincount(row[first], weights=length > 1, minlength=len(sizes))
            bare = np.flatnonzero(sparse & (2 * full <= errors))
            rows_out.append(bare)
            keys_out.append(mix(~band[bare].astype(U)))
    if not rows_out:
        return np.zeros(0, np.int64), np.zeros(0, U)
    return np.concatenate(rows_out), np.concatenate(keys_out)


def jaccard_groups(docs: DataFrame, width: int, similarity: tuple[int, int], id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group texts whose sets of `width`-word shingles are similar, directly or by links.

    `similarity` is a fraction (numerator, denominator) of at least one half. A text with
    fewer words than `width` has its whole word sequence as its only shingle; a text without
    words, or a null, has none and links with nothing. Returns id, n_shingles and
    component_id, the smallest id reachable. Ids should be unique; rows that repeat an id
    are returned as they are and count as one member. Other columns are ignored.
    """
    num, den = similarity
    spark = docs.sparkSession
    texts = docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds in shingle_sets(batch["text"], width):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, len(bounds) - 1), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.array(_sums(values, bounds).view(np.int64)), pa.array(_sums(mix(~values), bounds).view(np.int64)),
                     *_extremes(values, bounds), *map(pa.array, sketches(values, bounds))],
                    ["id", "n_shingles", "set_a", "set_b", "lowest", "highest", *SKETCH])

    sets = materialize(texts.mapInArrow(digest, ", ".join(
        f"{c} long" for c in ["id", "n_shingles", "set_a", "set_b", "lowest", "highest", *SKETCH])), "shingle-sets")
    same = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = (sets.join(same.where("copies > 1"), ["set_a", "set_b"]).where("id <> first")
              .select(F.col("id").alias("a"), F.col("first").alias("b")))
    # Of equal sets only the first row goes on.
    repeats = copies.select(F.col("a").alias("id")).distinct()
    single = texts.join(F.broadcast(repeats) if repeats.count() <= BROADCAST_IDS else repeats, "id", "left_anti")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for start, values, bounds in shingle_sets(batch["text"], width):
                row, key = segment_keys(values, bounds, num, den)
                sizes, own = np.diff(bounds), ids[start:start + len(bounds) - 1]
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(sizes[row].astype(np.int64)),
                                                  pa.array(own[row])], ["key", "size", "id"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingles that stand in several texts of a chunk, with the number of texts."""
        for batch in batches:
            for _, values, _ in shingle_sets(batch["text"], width):
                shingle, count = np.unique(values, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle[count > 1].view(np.int64)), pa.array(count[count > 1])],
                                                 ["shingle", "texts"])

    def rarest_first(values: np.ndarray) -> np.ndarray:
        """Values in one order for all texts: by the number of texts, then by hash."""
        if not len(frequent):
            return values
        at = np.minimum(np.searchsorted(frequent, values), len(frequent) - 1)
        return values[np.argsort(np.where(frequent[at] == values, texts_with[at], 0), kind="stable")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PAIRS_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, PAIRS_AT_ONCE)):
            pair_centre, pair_id = batch["centre"].to_numpy(), batch["id"].to_numpy()
            wide = batch["crowded"].to_numpy(zero_copy_only=False)
            _, one, of = np.unique(pair_centre, return_index=True, return_inverse=True)
            centres = [v[a:b] for _, v, w in shingle_sets(batch["centre_text"].take(pa.array(one)), width)
                       for a, b in zip(w[:-1], w[1:])]
            linked, more = np.zeros(len(pair_id), bool), []
            for start, values, bounds in shingle_sets(batch["text"], width):
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), start):
                    mine, centre = values[a:b], centres[of[i]]
                    at = np.minimum(np.searchsorted(centre, mine), len(centre) - 1)
                    inside = centre[at] == mine
                    common = int(inside.sum())
                    linked[i] = den * common >= num * (len(mine) + len(centre) - common)
                    extra = mine[~inside] if wide[i] else mine[:0]
                    # Shingles outside the centre that any further partner has to share.
                    needed = max(1, -(-num * (len(mine) + len(centre)) // (num + den)) - common)
                    chosen = max(0, len(extra) - needed + 1)
                    more.append((rarest_first(extra) if chosen else extra)[:chosen].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair_centre), pa.array(pair_id), pa.array(linked),
                 pa.array(more, pa.list_(pa.int64()))], ["centre", "id", "linked", "more"])

    def compare_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
        centres = texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text"))
        return materialize(pairs.join(texts, "id").join(centres, "centre")
                           .mapInArrow(compare, "centre long, id long, linked boolean, more array<long>"), "compared")

    def texts_of(pairs: DataFrame) -> DataFrame:
        ids = pairs.select("id").union(pairs.select("centre")).distinct()
        return materialize(texts.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "id"), "paired-texts")

    def linked_ids(compared: DataFrame) -> DataFrame:
        return compared.where("linked").select(F.col("id").alias("a"), F.col("centre").alias("b"))

    frequent, texts_with = np.zeros(0, U), np.zeros(0, np.int64)
    features = materialize(sets.select("id", F.col("n_shingles").alias("size"), *SKETCH).distinct(), "set-features")
    own = F.struct("id", F.col("n_shingles").alias("size"), *SKETCH).alias("own")
    marks = (sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct(own, "lowest", "highest")).alias("first"))
             .select("first.own.*", F.explode(F.array("first.lowest", "first.highest")).alias("mark")))
    centres = (marks.groupBy("mark").agg(F.min(F.struct("id", "size", *SKETCH)).alias("first"), F.count("*").alias("texts"))
               .where("texts > 1").select("mark", *[F.col(f"first.{c}").alias(f"centre_{c}") for c in ["id", "size", *SKETCH]]))
    near = materialize(marks.join(centres, "mark").where(F.col("id") != F.col("centre_id")).where(_may_link(num, den))
                       .select(F.col("centre_id").alias("centre"), "id", F.lit(False).alias("crowded")).distinct(), "near-pairs")
    joined = connected_components(linked_ids(compare_texts(near, texts_of(near))))

    group = Window.partitionBy("key")
    members = (single.mapInArrow(keys, "key long, size long, id long")
               .withColumn("shared", F.min("id").over(group) < F.max("id").over(group)).where("shared")
               .select("key", "id").join(features, "id").join(joined, "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    involved = None
    while True:
        first = F.first(F.struct("size", "id")).over(group.orderBy("size", "id"))
        shared = materialize(
            members.withColumn("centre", first["id"]).withColumn("crowd", F.count("*").over(group))
            .withColumn("open", F.min("component").over(group) < F.max("component").over(group)).where("open"), "shared-keys")
        # A crowded key whose texts are mostly in one component has few pairs left to compare.
        crowded = shared.where(F.col("crowd") > SMALL_GROUP)
        parts = (crowded.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key")
                 .agg(F.max(F.struct("n", "component"))["component"].alias("largest"),
                      (F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n")) > F.sum("n") * SMALL_GROUP).alias("wide")))
        crowded = crowded.join(parts, "key")
        columns = ["key", "size", "id", "component", *SKETCH]
        few, settling = shared.where(F.col("crowd") <= SMALL_GROUP).select(columns), crowded.where("not wide")

        def opposite(rows: DataFrame) -> DataFrame:
            return rows.select("key", F.col("size").alias("centre_size"), F.col("id").alias("centre"),
                               F.col("component").alias("centre_component"), *[F.col(c).alias(f"centre_{c}") for c in SKETCH])

        alike = _may_link(num, den) & (F.col("component") != F.col("centre_component"))
        pairs = (few.join(opposite(few), "key").where(alike & (F.col("centre") < F.col("id")))
                 .unionByName(settling.where("component <> largest").select(columns).join(opposite(settling), "key").where(alike))
                 .select(F.least("centre", "id").alias("centre"), F.greatest("centre", "id").alias("id"), F.lit(False).alias("crowded"))
                 .unionByName(crowded.where(F.col("wide") & (F.col("id") != F.col("centre")))
                              .select("centre", "id", F.lit(True).alias("crowded")))
                 .groupBy("centre", "id").agg(F.max("crowded").alias("crowded")))
        pairs = materialize(pairs, "pairs")
        if pairs.isEmpty():
            break
        if involved is None:
            involved = texts_of(pairs)
            counts = (involved.mapInArrow(repeated, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
                      .where(F.col("texts") > SMALL_GROUP).orderBy(F.desc("texts"), "shingle").limit(FREQUENT_SHINGLES).toArrow())
            frequent, texts_with = counts["shingle"].to_numpy().view(U), counts["texts"].to_numpy()
            order = np.argsort(frequent)
            frequent, texts_with = frequent[order], texts_with[order]
        compared = compare_texts(pairs, involved)
        joined = connected_components(linked_ids(compared).unionByName(joined.toDF("a", "b")))
        members = (compared.select(F.explode("more").alias("shingle"), "centre", "id")
                   .select(F.xxhash64("centre", "shingle").alias("key"), "id").join(features, "id").join(joined, "id", "left")
                   .withColumn("component", F.coalesce("component", "id")))

    links = copies.unionByName(joined.toDF("a", "b"))
    return (sets.select("id", "n_shingles").join(connected_components(links), "id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")))
