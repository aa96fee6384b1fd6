"""Texts are compared in full only when their sets can be similar enough."""

from __future__ import annotations

import numpy as np

from basketry.llm import ngram_jaccard


def test_shared_passage_alone_makes_no_comparison(spark, monkeypatch):
    compared = []

    def counting(df, name, write=ngram_jaccard.materialize):
        table = write(df, name)
        if name == "compared":
            compared.append(table.count())
        return table

    monkeypatch.setattr(ngram_jaccard, "materialize", counting)
    passage = "this passage stands in every one of these texts"
    rows = [(i, passage + "".join(f" own{i}x{j}" for j in range(6))) for i in range(150)]
    rows += [(1000 + i, " ".join(f"word{j}" for j in range(60)) + f" end{i}") for i in range(20)]
    groups = {r.doc_id: r.component_id for r in ngram_jaccard.jaccard_groups(
        spark.createDataFrame(rows, "doc_id long, text string"), 4, (85, 100)).collect()}
    assert groups == {i: i for i in range(150)} | {1000 + i: 1000 for i in range(20)}
    assert sum(compared) < 100


def test_sketches_never_differ_more_than_the_sets():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**63, n).astype(np.uint64)) for n in (0, 1, 40, 900)]
    sets += [np.sort(np.append(sets[3][5:], np.uint64(7))), np.zeros(0, np.uint64)]
    bits = np.stack(ngram_jaccard.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)])), 1)
    for a, left in zip(sets, bits):
        for b, right in zip(sets, bits):
            assert np.bitwise_count((left ^ right).view(np.uint64)).sum() <= len(np.setxor1d(a, b))
