"""Cross-entropy difference between a target and a background language model.

Both are bigram models over all words of all documents, with the same smoothing: a bigram's
probability is its count plus PRIOR times the word's unigram probability, over the context's
count plus PRIOR. Counts of the most frequent words and bigrams, a fixed number, are sent to
the tasks. All other words of the documents meet in groups of the same word or bigram, where
they are counted and scored at once; without the busiest keys, no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import mix, text_chunks, word_hashes, word_spans
from basketry.sources.tables import materialize

FREQUENT_WORDS = 20_000
FREQUENT_BIGRAMS = 100_000
PRIOR = 50.0
ASKED = ["id", "group", "pair", "word", "followed", "target", "n_words", "part"]


def _summed(keys: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with their counts in target and in background rows."""
    key, of = np.unique(keys, return_inverse=True)
    wanted = np.bincount(of, weights=target, minlength=len(key)).astype(np.int64)
    return key, wanted, np.bincount(of, minlength=len(key)) - wanted


def _find(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The place of each value in a sorted array, -1 for those not in it."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def score_difference(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by how much better the target model predicts it, per word.

    `targets` lists the ids of the documents that show the wanted style; all others make the
    background. Returns id, n_words and score: background minus target cross-entropy in nats
    per word, so higher is closer to the target. Null texts and texts without words score 0;
    ids should be unique.
    """
    spark = docs.sparkSession
    marked = (docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
              .join(targets.select(F.col(id_col).alias("id")).distinct().withColumn("target", F.lit(True)), "id", "left")
              .withColumn("target", F.coalesce("target", F.lit(False))))

    def chunks(batch: pa.RecordBatch) -> Iterator[tuple]:
        target = batch["target"].to_numpy(zero_copy_only=False)
        for start, data, offsets in text_chunks(batch["text"]):
            first, last, bounds = word_spans(data, offsets)
            row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) + start
            yield start, bounds, row, word_hashes(data, first, last), target

    def rows(keys: np.ndarray, target: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(keys, target)], ["key", "wanted", "other"])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(hashes.view(np.int64), target[row]) for _, _, row, hashes, target in chunks(batch)]
            if found:
                yield rows(*(np.concatenate(x) for x in zip(*found)))

    counts = "key long, wanted long, other long"
    totals = (F.sum("wanted").alias("wanted"), F.sum("other").alias("other"))
    unigrams = materialize(marked.mapInArrow(words, counts).groupBy("key").agg(*totals), "word-counts")
    top = unigrams.orderBy(F.desc(F.col("wanted") + F.col("other")), "key").limit(FREQUENT_WORDS).orderBy("key").toArrow()
    busy_word = top["key"].to_numpy()
    context = np.stack([top["wanted"].to_numpy(), top["other"].to_numpy()])
    *everything, distinct = unigrams.agg(F.coalesce(F.sum("wanted"), F.lit(0)), F.coalesce(F.sum("other"), F.lit(0)), F.count("*")).first()
    size = np.array(everything, float)[:, None] + distinct

    def bigrams(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """One key per word, made of the word before it, or the start of the text, and itself."""
        before = np.concatenate((np.zeros(1, np.uint64), hashes[:-1]))[:len(hashes)]
        before[bounds[:-1][np.diff(bounds) > 0]] = 0
        return mix(before * np.uint64(3) + mix(hashes)).view(np.int64)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, bounds, row, hashes, target in chunks(batch):
                frequent = _find(busy_word, hashes.view(np.int64)) >= 0
                yield rows(bigrams(bounds, hashes)[frequent], target[row[frequent]])

    # Which bigrams are sent to the tasks changes the speed only, so a sample may choose them.
    sample = marked.where(F.xxhash64("id") % 16 == 0).mapInArrow(pairs, counts).groupBy("key").agg(*totals)
    chosen = sample.orderBy(F.desc(F.col("wanted") + F.col("other")), "key").limit(FREQUENT_BIGRAMS).select("key").toArrow()
    busy_key = np.sort(chosen["key"].to_numpy())

    def busy_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the chosen bigrams, and of texts with words under their number."""
        seen = np.zeros((2, len(busy_key) + 1), np.int64)
        for batch in batches:
            for start, bounds, row, hashes, target in chunks(batch):
                at = _find(busy_key, bigrams(bounds, hashes))
                begun = target[start:start + len(bounds) - 1][np.diff(bounds) > 0]
                for side, of in enumerate((target[row], ~target[row])):
                    seen[side, :-1] += np.bincount(at[of & (at >= 0)], minlength=len(busy_key))
                    seen[side, -1] += (begun if side == 0 else ~begun).sum()
        some = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(x[some]) for x in seen)], ["key", "wanted", "other"])

    counted = marked.mapInArrow(busy_pairs, counts).groupBy("key").agg(*totals).toArrow()
    busy_counts = np.zeros((2, len(busy_key) + 1), np.int64)
    busy_counts[:, counted["key"].to_numpy()] = counted["wanted"].to_numpy(), counted["other"].to_numpy()

    def ratio(target_and_background: np.ndarray) -> np.ndarray:
        return np.log(target_and_background[0] / target_and_background[1])

    def gain(seen: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Log ratio of both models' numerators, from the counts of bigrams and of their words."""
        return ratio(seen + PRIOR * (word + 1) / size)

    shared = spark.sparkContext.broadcast((busy_word, context, busy_key, busy_counts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text one row for what the frequent counts tell, and a row for each other word.

        A rare word is grouped by itself, which gives its own count and those of its bigrams;
        a rare bigram of a frequent word is grouped by the bigram. `word` is the frequent
        word's place or -1, `followed` whether the word is the context of another one.
        """
        busy_word, context, busy_key, busy_counts = shared.value
        for batch in batches:
            ids = batch["id"].to_numpy()
            for start, bounds, row, hashes, target in chunks(batch):
                n = len(bounds) - 1
                key, word = bigrams(bounds, hashes), _find(busy_word, hashes.view(np.int64))
                at = np.where(word >= 0, _find(busy_key, key), -1)
                followed = np.ones(len(row), bool)
                followed[bounds[1:][np.diff(bounds) > 0] - 1] = False
                part = np.where(np.diff(bounds) > 0, -ratio(busy_counts[:, -1:] + PRIOR), 0.0)
                known, ahead = at >= 0, (word >= 0) & followed
                part += np.bincount(row[known] - start, weights=gain(busy_counts[:, at[known]], context[:, word[known]]), minlength=n)
                part -= np.bincount(row[ahead] - start, weights=ratio(context[:, word[ahead]] + PRIOR), minlength=n)
                none = pa.nulls(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:start + n]), none.cast(pa.int64()), none.cast(pa.int64()), none.cast(pa.int32()),
                     none.cast(pa.bool_()), none.cast(pa.bool_()), pa.array(np.diff(bounds)), pa.array(part)], ASKED)
                left = ~known
                count = int(left.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row[left]]), pa.array(np.where(word >= 0, key, hashes.view(np.int64))[left]), pa.array(key[left]),
                     pa.array(word[left].astype(np.int32)), pa.array(followed[left]), pa.array(target[row[left]]),
                     pa.nulls(count, pa.int64()), pa.nulls(count, pa.float64())], ASKED)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, context, _, _ = shared.value
        for batch in batches:
            word, followed = batch["word"].to_numpy(), batch["followed"].to_numpy(zero_copy_only=False)
            seen, own = (np.stack([batch[f"{x}_wanted"].to_numpy(), batch[f"{x}_all"].to_numpy() - batch[f"{x}_wanted"].to_numpy()])
                         for x in ("pair", "group"))
            rare = word < 0
            if context.size:
                own = np.where(rare, own, context[:, word])
            part = gain(seen, own) - np.where(rare & followed, ratio(own + PRIOR), 0.0)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.zeros(len(part), np.int64)), pa.array(part)], ["id", "n_words", "part"])

    asked = marked.mapInArrow(ask, "id long, group long, pair long, word int, followed boolean, target boolean, n_words long, part double")
    wanted = F.sum(F.col("target").cast("long"))
    group, pair = Window.partitionBy("group"), Window.partitionBy("group", "pair")
    looked_up = (asked.where("group is not null").select("id", "group", "pair", "word", "followed", "target")
                 .select("id", "word", "followed", wanted.over(group).alias("group_wanted"), F.count("*").over(group).alias("group_all"),
                         wanted.over(pair).alias("pair_wanted"), F.count("*").over(pair).alias("pair_all"))
                 .mapInArrow(answer, "id long, n_words long, part double"))
    return (asked.where("group is null").select("id", "n_words", "part").unionByName(looked_up)
            .groupBy("id").agg(F.sum("n_words").alias("n_words"), F.sum("part").alias("total"))
            .select(F.col("id").alias(id_col), "n_words",
                    F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).otherwise(0.0).alias("score")))
