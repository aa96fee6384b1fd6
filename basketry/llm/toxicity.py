"""Toxicity of texts from document labels alone, by multiple-instance learning.

A document is toxic if at least one of its sentences is. Each sentence gets a probability
from a logistic model over hashed words and word beginnings; a document's score is their
noisy-or, 1 - prod(1 - p). Training maximises the likelihood of the document labels, and the
sentence probabilities that come out of it show where the offence stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.words import _BASE_INV, _BYTE_CODE, _BASE, _power_table, mix, text_chunks, word_spans

BUCKETS = 1 << 20
BEGINNINGS = (4, 5, 6)
SAMPLE_DOCS = 5_000
SAMPLE_CHARS = 20_000
ROUNDS = 60
MIN_SURPRISE = 6.0
DECAY = 0.01
START_BIAS = -7.0
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in ".!?"]] = True


def sentence_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of all words (one row per word) with each word's sentence.

    Returns (buckets, sentence of each word, row of each sentence, first byte of each
    sentence). A sentence ends with a word that ends in a full stop, exclamation or question
    mark, with a line break, or with the text.
    """
    start, end, bounds = word_spans(data, offsets)
    if not len(start):
        return np.zeros((0, 1 + len(BEGINNINGS)), np.int64), *[np.zeros(0, np.int64)] * 3
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODE[data] * _power_table("up", _BASE, len(data) + 1)[:len(data)], out=prefix[1:])
    back = _power_table("down", _BASE_INV, len(data) + 1)[start]
    # Punctuation at the end does not make another word.
    bare = np.where(~np.isin(data[end - 1], np.frombuffer(b".,!?;:", np.uint8)) | (end - start == 1), end, end - 1)
    columns = [mix((prefix[bare] - prefix[start]) * back)]
    for length in BEGINNINGS:
        columns.append(mix((prefix[np.minimum(start + length, bare)] - prefix[start]) * back + np.uint64(length)))
    breaks = np.concatenate(([0], np.cumsum(data == 10)))
    opens = np.ones(len(start), bool)
    opens[1:] = _MARK[data[end[:-1] - 1]] | (breaks[start[1:]] > breaks[start[:-1]])
    opens[bounds[:-1][bounds[:-1] < len(start)]] = True
    first = np.flatnonzero(opens)
    row = np.searchsorted(bounds, first, side="right") - 1
    return (np.stack(columns, 1) % np.uint64(BUCKETS)).astype(np.int64), np.cumsum(opens) - 1, row, start[first]


def sentence_logits(weights: np.ndarray, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
    """Log-odds of each sentence; minus infinity if it has no feature that training gave a weight.

    Such a sentence says nothing about toxicity, so any number of them leaves a text clean.
    """
    known = weights[features]
    logit = weights[BUCKETS] + np.bincount(sentence, weights=known.sum(1), minlength=count)
    return np.where(np.bincount(sentence, weights=known.any(1), minlength=count) > 0, logit, -np.inf)


def train(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Feature weights, the bias last, fitted to document labels by Adagrad."""
    features, sentences, rows, n = [], [], [], 0
    for row, data, offsets in text_chunks(texts):
        f, s, r, _ = sentence_features(data, offsets)
        features.append(f.astype(np.int32))
        sentences.append(s + n)
        rows.append(r + row)
        n += len(r)
    weights = np.zeros(BUCKETS + 1)
    weights[BUCKETS] = START_BIAS
    if not n or not (labels == 1).any():
        return weights
    features, sentence, row = np.concatenate(features), np.concatenate(sentences), np.concatenate(rows)
    # Keep features that stand in far more toxic documents than chance would put there;
    # the others would only let the model learn single documents by heart.
    toxic = labels == 1
    rate = toxic.mean()
    seen, seen_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for column in features.T:
        bucket, doc = np.divmod(np.unique(column.astype(np.int64) * len(labels) + row[sentence]), len(labels))
        seen += np.bincount(bucket, minlength=BUCKETS)
        seen_toxic += np.bincount(bucket, weights=toxic[doc], minlength=BUCKETS)
    surprise = (seen_toxic - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    word, place = np.nonzero((surprise > MIN_SURPRISE)[features])
    feature, sentence = features[word, place], sentence[word]
    power = np.zeros(BUCKETS + 1)
    for _ in range(ROUNDS):
        logit = weights[BUCKETS] + np.bincount(sentence, weights=weights[feature], minlength=n)
        total = np.bincount(row, weights=np.logaddexp(0, logit), minlength=len(labels))
        pull = np.where(toxic, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0)[row] / (1 + np.exp(-np.clip(logit, -500, 500)))
        step = np.append(np.bincount(feature, weights=pull[sentence], minlength=BUCKETS), pull.sum())
        step[:BUCKETS] += DECAY * weights[:BUCKETS]
        power += step ** 2
        weights -= step / np.sqrt(power + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Train on at most `sample_docs` labelled texts of at most SAMPLE_CHARS characters.

    The sample is the same for the same rows. Without labelled texts of both kinds the model
    calls nothing toxic.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_label"))
    picked = known.orderBy(F.xxhash64(id_col), id_col).limit(sample_docs)
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).where(F.length("_text") <= SAMPLE_CHARS)
            .join(F.broadcast(picked), id_col).orderBy(id_col).select("_text", "_label").toArrow().combine_chunks())
    if not rows.num_rows:
        return train(pa.array([], pa.string()), np.zeros(0))
    return train(rows["_text"].combine_chunks(), rows["_label"].to_numpy())


def text_scores(texts: pa.Array, weights: np.ndarray, threshold: float) -> Iterator[tuple]:
    """(first row, score, offending sentences, byte offset of the worst or -1) for chunks of a text column."""
    for start, data, offsets in text_chunks(texts):
        n = len(offsets) - 1
        features, sentence, row, at = sentence_features(data, offsets)
        logit = sentence_logits(weights, features, sentence, len(row))
        score = -np.expm1(-np.bincount(row, weights=np.logaddexp(0, logit), minlength=n))
        bad = np.bincount(row, weights=logit >= np.log(threshold / (1 - threshold)), minlength=n)
        order = np.lexsort((-at, logit, row))
        last = np.flatnonzero(np.diff(row[order], append=n + 1)) if len(row) else order
        worst = np.full(n, -1)
        worst[row[order][last]] = at[order][last] - offsets[row[order][last]]
        yield start, score, bad, worst


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.5) -> DataFrame:
    """Score every whole text and locate its worst sentence.

    Returns id, score (0 to 1), predicted (1 from `threshold` on), n_offending (sentences
    that reach the threshold alone) and worst_at (byte offset of the most offensive one, null
    without words). Null and empty texts score 0. Rows are independent of each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, score, bad, worst in text_scores(batch["text"], shared.value, threshold):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(start, len(score)), pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                     pa.array(bad.astype(np.int64)), pa.array(worst, pa.int64(), mask=worst < 0)],
                    ["id", "score", "predicted", "n_offending", "worst_at"])

    return (docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
            .mapInArrow(run, "id long, score double, predicted int, n_offending long, worst_at long")
            .withColumnRenamed("id", id_col))


def remove_toxic(docs: DataFrame, weights: np.ndarray, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows, with all columns, whose whole text scores below `threshold`.

    Rows pass the scorer as they are, so nothing is joined or shuffled. Null and empty texts
    stay; repeated rows stay or go together.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, score, _, _ in text_scores(batch[text_col], shared.value, threshold):
                yield batch.slice(start, len(score)).filter(pa.array(score < threshold))

    return docs.mapInArrow(run, docs.schema)
