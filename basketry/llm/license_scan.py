"""License notices inside texts.

Notices, standard headers and full license texts are templates, compared by their runs of two
words without punctuation at word ends. A text can only hold a template if it has enough of
the template's shingles anywhere, which one lookup per shingle tells. In the few texts that do,
the shortest runs with enough of them are the places of the notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.words import shingles, text_chunks, word_hashes, word_spans

SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
License for more details."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
#: License identifiers with the short notices and standard headers under which texts are released.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", _APACHE_HEADER],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "under the MIT License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GPL_HEADER.format(3)],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GPL_HEADER.format(2)],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "under the BSD 3-Clause License"],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0.", _MPL_HEADER],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "under CC BY 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "under CC BY-NC 4.0"],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
}


_MARKS = np.zeros(256, bool)
_MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def all_notices() -> dict[str, list[str]]:
    """NOTICES with the full license texts, which may lie in a zip with the package."""
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda x: x.name):
        if file.name.endswith(".txt"):
            out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return out


def _hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, shingles, their bounds, word number of each shingle) of runs of rows.

    Punctuation around words is left out, and so are words of nothing else, as in comments.
    """
    for row, data, offsets in text_chunks(texts):
        start, end, bounds = word_spans(data, offsets)
        number = np.arange(len(start)) - np.repeat(bounds[:-1], np.diff(bounds))
        letters = np.flatnonzero(~_MARKS[data] & (data > 32))
        if len(letters):
            first = np.searchsorted(letters, start)
            last = np.searchsorted(letters, end) - 1
            kept = last >= first
            start, end = letters[first[kept]], letters[last[kept]] + 1
        else:
            kept = np.zeros(len(start), bool)
            start, end = start[kept], end[kept]
        bounds = np.concatenate(([0], np.cumsum(kept)))[bounds]
        values, cuts = shingles(word_hashes(data, start, end), bounds, SHINGLE_WORDS)
        of = np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))
        yield row, values, cuts, number[kept][bounds[of] + np.arange(len(values)) - cuts[of]]


def _places(at: np.ndarray, term: np.ndarray, needed: int, length: int) -> Iterator[np.ndarray]:
    """Separate runs of hits, each with `needed` distinct terms within twice the template's length."""
    seen: dict[int, int] = {}
    low = high = 0
    while high < len(at):
        seen[term[high]] = seen.get(term[high], 0) + 1
        high += 1
        while at[high - 1] - at[low] >= 2 * length or seen[term[low]] > 1:
            seen[term[low]] -= 1
            if not seen[term[low]]:
                del seen[term[low]]
            low += 1
        if len(seen) >= needed:
            # The rest of the notice belongs to it as well, up to the first shingle it has already.
            while high < len(at) and term[high] not in seen and at[high] - at[low] < 2 * length:
                seen[term[high]] = 1
                high += 1
            yield np.arange(low, high)
            seen, low = {}, high


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every license notice in every text.

    Returns id, license, word (where the notice starts) and containment, the share of the
    notice's shingles found there. Of notices that share shingles of the text, those with the
    most shingles found are returned, at equal numbers those with the highest containment, and
    one license only once. Null and empty texts match nothing; rows are independent.
    """
    named = [(name, text) for name, texts in (notices or all_notices()).items() for text in texts]
    sets = [np.unique(values[a:b]) for _, values, bounds, _ in _hashes(pa.array([text for _, text in named]))
            for a, b in zip(bounds[:-1], bounds[1:])]
    lengths = [b - a for _, _, bounds, _ in _hashes(pa.array([text for _, text in named])) for a, b in zip(bounds[:-1], bounds[1:])]
    vocabulary = np.unique(np.concatenate(sets))
    member = np.stack([np.isin(vocabulary, s) for s in sets], axis=1)
    sizes = np.array([max(1, len(s)) for s in sets])
    needed = np.maximum(1, np.ceil(MIN_CONTAINMENT * sizes - 1e-9)).astype(np.int64)

    def in_text(at: np.ndarray, term: np.ndarray) -> list[tuple[int, str, float]]:
        """(first shingle, license, containment) of the notices among the known shingles of a text."""
        found = []
        for t in np.flatnonzero(member[np.unique(term)].sum(0) >= needed):
            own = np.flatnonzero(member[term, t])
            for run in _places(at[own], term[own], int(needed[t]), int(lengths[t])):
                count = len(np.unique(term[own[run]]))
                found.append((-count, -count / sizes[t], int(at[own[run[0]]]), named[t][0], own[run]))
        taken: dict[int, tuple] = {}
        out = []
        for count, share, first, name, hits in sorted(found, key=lambda x: x[:4]):
            others = {taken[h] for h in hits.tolist() if h in taken}
            if all(other[:2] == (count, share) and other[2] != name for other in others):
                out.append((first, name, -share))
                taken.update((h, (count, share, name)) for h in hits.tolist())
        return sorted(out)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for first_row, values, bounds, number in _hashes(batch["text"]):
                term = np.minimum(np.searchsorted(vocabulary, values), len(vocabulary) - 1)
                at = np.flatnonzero(vocabulary[term] == values)
                cuts = np.searchsorted(at, bounds)
                for row in np.flatnonzero(np.diff(cuts) >= needed.min()):
                    some = at[cuts[row]:cuts[row + 1]]
                    kept += [(first_row + int(row), name, int(number[first]), share) for first, name, share in in_text(some, term[some])]
            row, name, word, share = zip(*kept) if kept else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(row, pa.int64())), pa.array(name, pa.string()), pa.array(word, pa.int64()),
                 pa.array(share, pa.float64())], ["id", "license", "word", "containment"])

    return (docs.selectExpr(f"`{id_col}` as id", f"`{text_col}` as text")
            .mapInArrow(scan, "id long, license string, word long, containment double").withColumnRenamed("id", id_col))
