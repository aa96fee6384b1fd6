"""Benchmark items inside documents, also reworded ones.

Documents are cut into overlapping passages, sized by the length of the items searched for. A
passage can only hold a share of an item's words in order if it holds that share of them in any
order, so counting shared words, each as often as both sides have it, finds every candidate.
The longest common subsequence of their words then decides, with the words of the item's last
sentence, its answer, as a second check for reworded items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.words import text_chunks, word_hashes, word_spans
from basketry.sources.tables import materialize

ITEMS_AT_ONCE = 480
MIN_BLOCK = 64
WORDS_AT_ONCE = 16_384
SURE_OVERLAP = 0.8
MIN_OVERLAP = 0.6


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    where: dict[int, int] = {}
    for i, term in enumerate(item.tolist()):
        where[term] = where.get(term, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for term in passage.tolist():
        hit = row & where.get(term, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _words(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, data, offsets in text_chunks(pa.array(texts, pa.string())):
        start, end, bounds = word_spans(data, offsets)
        values = word_hashes(data, start, end)
        out += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def _repeats(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one of a sorted array."""
    place = np.arange(len(values))
    return place - np.maximum.accumulate(np.where(np.append(True, values[1:] != values[:-1])[:len(values)], place, 0))


class ItemIndex:
    """Items of similar length, and the search for them in the words of texts.

    Passages are two blocks long and start at every block. A block has at least twice as many
    words as an item, so some passage holds a copy whole even if it has grown to twice its length.
    """

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]], block: int):
        self.ids, words, answers = zip(*items)
        self.block = block
        self.vocabulary = np.unique(np.concatenate(words))
        self.terms = [np.searchsorted(self.vocabulary, w) for w in words]
        self.answers = [np.searchsorted(self.vocabulary, a) for a in answers]
        self.needed = np.ceil(MIN_OVERLAP * np.array([len(w) for w in words]) - 1e-9).astype(np.min_scalar_type(block))
        # One row for the first, second, ... occurrence of a term, telling which items have it.
        ordered = [np.sort(t) for t in self.terms]
        self.most = np.zeros(len(self.vocabulary), np.int64)
        for t in ordered:
            np.maximum.at(self.most, t, _repeats(t) + 1)
        self.first = np.cumsum(self.most) - self.most
        self.holds = np.zeros((self.most.sum(), len(items)), np.min_scalar_type(block))
        for i, t in enumerate(ordered):
            self.holds[self.first[t] + _repeats(t), i] = 1

    def search(self, words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, float, bool]]:
        """(row, item id, overlap, answer) of every passage that holds an item."""
        term = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        term = np.where(self.vocabulary[term] == words, term, -1)
        count = np.diff(bounds)
        passages = np.where(count > 0, np.maximum(-(-count // self.block) - 1, 1), 0)
        row = np.repeat(np.arange(len(count)), passages)
        start = bounds[row] + (np.arange(len(row)) - np.repeat(np.cumsum(passages) - passages, passages)) * self.block
        size = np.minimum(start + 2 * self.block, bounds[row + 1]) - start
        step = max(1, WORDS_AT_ONCE // self.block)
        for low in range(0, len(row), step):
            sizes = size[low:low + step]
            before = np.cumsum(sizes) - sizes
            some = term[np.repeat(start[low:low + step] - before, sizes) + np.arange(sizes.sum())]
            key = np.sort((np.repeat(np.arange(len(sizes)), sizes) * len(self.vocabulary) + some)[some >= 0])
            of, known = np.divmod(key, len(self.vocabulary))
            repeat = _repeats(key)
            useful = repeat < self.most[known]
            of, line = of[useful], (self.first[known] + repeat)[useful]
            if not len(of):
                continue
            opens = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            shared = np.add.reduceat(self.holds[line], opens, axis=0, dtype=self.holds.dtype)
            for p, i in zip(*np.nonzero(shared >= self.needed)):
                at = low + of[opens[p]]
                passage = term[start[at]:start[at] + size[at]]
                overlap = common_words(self.terms[i], passage) / len(self.terms[i])
                if overlap >= MIN_OVERLAP:
                    answer = common_words(self.answers[i], passage) * 2 > len(self.answers[i])
                    if answer or overlap >= SURE_OVERLAP:
                        yield int(row[at]), self.ids[i], overlap, answer


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item whose text it holds.

    Returns id, item_id, overlap (share of the item's words found in order in one passage)
    and answer (whether most of its last sentence is among them). An item counts as found
    from an overlap of 0.8, or from 0.6 with its answer. Null and empty texts match nothing;
    repeated items are reported under each item_id; other columns are ignored. Items are
    searched for in parts of ITEMS_AT_ONCE, which bounds the memory of a task.
    """
    texts = benchmark.where("text is not null").select("item_id", "text").distinct()
    parts = max(1, -(-texts.count() // ITEMS_AT_ONCE))
    place = F.row_number().over(Window.orderBy("item_id", "text")) % parts
    numbered = materialize(texts.withColumn("part", place), "benchmark-items")
    found = [_find_part(docs, numbered.where(F.col("part") == part).collect(), id_col, text_col) for part in range(parts)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.unionByName(more)
    return leaks.groupBy(id_col, "item_id").agg(F.max("overlap").alias("overlap"), F.max("answer").alias("answer"))


def _find_part(docs: DataFrame, rows: list, id_col: str, text_col: str) -> DataFrame:
    answers = _words([(re.split(r"(?<=[.?!])\s+", r.text.strip()) or [""])[-1] for r in rows])
    groups: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for r, words, answer in zip(rows, _words([r.text for r in rows]), answers):
        if len(words):
            groups.setdefault(max(MIN_BLOCK, 1 << (2 * len(words) - 1).bit_length()), []).append((r.item_id, words, answer))
    shared = docs.sparkSession.sparkContext.broadcast([ItemIndex(items, block) for block, items in sorted(groups.items())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first_row, data, offsets in text_chunks(batch["text"]):
                start, end, bounds = word_spans(data, offsets)
                words = word_hashes(data, start, end)
                found += [(first_row + row, *leak) for index in shared.value for row, *leak in index.search(words, bounds)]
            row, item, overlap, answer = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row, pa.int64())), pa.array(item, pa.int64()), pa.array(overlap, pa.float64()),
                 pa.array(answer, pa.bool_())], ["id", "item_id", "overlap", "answer"])

    return (docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text")
            .mapInArrow(search, "id long, item_id long, overlap double, answer boolean").withColumnRenamed("id", id_col))
