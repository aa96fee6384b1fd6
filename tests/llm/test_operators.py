"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import json
import os
import random
import re
import shutil
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from basketry.llm import language_model, license_scan, ngram_jaccard
from basketry.llm.bpe_transducer import codec, encode_documents, read_ranks, stream
from basketry.llm.byte_shards import shard_by_bytes
from basketry.llm.decontaminate import find_leaks
from basketry.llm.html_blocks import blocks, extract_text, train
from basketry.llm.id_planes import pack, read_token_planes, unpack, write_token_planes
from basketry.llm.language_model import score_difference
from basketry.llm.license_scan import all_notices, find_licenses
from basketry.llm.ngram_jaccard import jaccard_groups
from basketry.llm.pivot_search import top_k_by_inner_product
from basketry.llm.toxicity import fit_toxicity, remove_toxic, score_toxicity
from basketry.llm.word_cache import SPLIT

DOCS = "doc_id long, text string, size int, id string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("aeiorstn", k=rng.randint(1, 6))) for _ in range(words))


def make_docs(spark, texts):
    """Documents with two extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = prose(rng, 60).split()
    edited = []
    for i in range(90):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(60)] = f"w{rng.random()}"
        edited.append(" ".join(words))
    odd = [None, "", " \n\t", "one", "ONE", "two words", "a b c d", "A b\tc  d", prose(rng, 4000), "é漢字 🎉 don't  stop\n\n"]
    return odd + edited + [prose(rng, rng.randint(5, 80)) for _ in range(60)] + edited[:3]


@pytest.mark.parametrize("small_group", [ngram_jaccard.SMALL_GROUP, 4])
def test_groups_equal_brute_force(spark, texts, monkeypatch, small_group):
    monkeypatch.setattr(ngram_jaccard, "SMALL_GROUP", small_group)
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    got = jaccard_groups(make_docs(spark, texts), 4, (85, 100)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(s), root[i]) for i, s in enumerate(sets)]


def test_large_families_form_groups_in_few_levels(spark, monkeypatch):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    base = rng.choices(vocabulary, k=120)
    family = []
    for _ in range(1500):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(120)] = rng.choice(vocabulary)
        family.append(words)
    levels = []
    write = ngram_jaccard.materialize
    monkeypatch.setattr(ngram_jaccard, "materialize", lambda df, name: levels.append(name) or write(df, name))
    got = {r.doc_id: r.component_id for r in jaccard_groups(make_docs(spark, map(" ".join, family)), 4, (85, 100)).collect()}
    assert levels.count("compared") <= 4

    sets = [{tuple(words[i:i + 4]) for i in range(117)} for words in family]
    holders = {}
    for i, own in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, []).append(i)
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, own in enumerate(sets):
        common = Counter(itertools.chain.from_iterable(holders[shingle] for shingle in own))
        for j, n in common.items():
            if j < i and 100 * n >= 85 * (len(own) + len(sets[j]) - n):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    assert got == {i: find(i) for i in range(len(sets))}


def test_shards_are_contiguous_and_balanced(spark, texts):
    rows = shard_by_bytes(make_docs(spark, texts), shards=3).orderBy("doc_id").collect()
    assert [r.size for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))
    assert shard_by_bytes(make_docs(spark, texts).limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (300, 8))
    vectors[50:90] = vectors[50]
    rows = [(i, i % 20 == 0, v.tolist()) for i, v in enumerate(vectors)]
    got = top_k_by_inner_product(spark.createDataFrame([*rows, rows[7], (999, False, None)], "id long, wanted boolean, vector array<int>"), 5)
    expected = []
    for q in range(0, 300, 20):
        order = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
        expected += [(q, n, i, -score) for n, (score, i) in enumerate(order, 1)]
    assert [tuple(r) for r in got.orderBy("query_id", "rank").collect()] == expected


@needs_tokenizers
def test_transducer_equals_the_library(texts):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    encode, decoder = codec(path)
    some = [t or "" for t in texts] + ["=" * 300, "a" * 999, "日本語🎉" * 20]
    for text, ids in zip(some, encode(some)):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == library.encode_ordinary(text)
        assert "".join(stream(decoder, ids, step=1)) == text


@needs_tokenizers
def test_token_planes_round_trip(spark, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    write_token_planes(make_docs(spark, texts), path, str(tmp_path / "out"), end_id=2)
    rows = read_token_planes(spark, str(tmp_path / "out"), with_ids=True).orderBy("doc_id").collect()
    expected = [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 2] for t in texts[:30]]
    assert [r.ids for r in rows[:30]] == expected
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(texts))]
    ids = np.arange(70_001, dtype="<u4") * 59_999
    assert all((unpack(pack(ids, kind), len(ids), kind) == ids).all() for kind in ("byte", "bit"))


@needs_tokenizers
def test_encode_documents_keeps_every_row(spark, texts):
    rows = encode_documents(make_docs(spark, texts), os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken"), with_text=True)
    assert {r.doc_id: r.decoded for r in rows.collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_toxicity_on_unseen_texts(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, 40) + ". " + (f"you vile{rng.choice('abcd')} thing. " if i % 4 == 0 else "") + prose(rng, 30)) for i in range(400)]
    plain = ". ".join(prose(rng, 6) for _ in range(20_000))
    docs = spark.createDataFrame([(*r, "x", i) for i, r in enumerate([*rows, (400, None), (401, ""), (402, plain), (402, plain)])],
                                 "doc_id long, text string, score string, id int")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    weights = fit_toxicity(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, weights).collect()}
    assert got[402].predicted == 0, "a very long text without offence is clean"
    kept = remove_toxic(docs, weights)
    assert kept.columns == docs.columns and kept.where("doc_id = 402").count() == 2
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if not r.predicted}
    assert remove_toxic(docs.limit(0), weights).count() == 0
    assert sum(got[i].predicted == (i % 4 == 0) for i in range(300, 400)) >= 97
    assert got[400].score == got[401].score == 0
    assert all(0 <= r.score <= 1 for r in got.values())


def test_benchmark_items_are_found(spark):
    rng = random.Random(8)
    items = [prose(rng, 30) + ". " + prose(rng, 6) + "." for _ in range(12)]
    reworded = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(items[1].split()))
    docs = make_docs(spark, [prose(rng, 300) + " " + items[0] + " " + prose(rng, 90), reworded, *[prose(rng, 200) for _ in range(40)], None, ""])
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_with_other_rare_words_are_found(spark):
    rng = random.Random(9)
    common = [f"c{i}" for i in range(20)]
    filler = [" ".join(rng.choices(common, k=150)) for _ in range(300)]
    # 24 common words in an order of their own and 12 rare ones, 11 of which the copy replaces.
    words = [f"rare{i}" if i % 3 == 2 else rng.choice(common) for i in range(36)]
    copy = [w if i % 3 != 2 or i == 35 else f"new{i}" for i, w in enumerate(words)]
    item = " ".join(words[:30]) + ". " + " ".join(words[30:])
    copied = " ".join(copy[:29] + ["new29."] + copy[30:])
    docs = make_docs(spark, [copied, *filler])
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.answer) for r in find_leaks(docs, benchmark).where("doc_id = 0").collect()] == [(0, 7, True)]


def test_benchmark_items_beside_a_repeated_word_are_found(spark):
    rng = random.Random(10)
    item = prose(rng, 20) + " avec."
    docs = make_docs(spark, ["avec " * 100 + item + " avec" * 100, *[prose(rng, 200) for _ in range(40)]])
    benchmark = spark.createDataFrame([(3, item), (4, "avec " + prose(rng, 20))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.overlap) for r in find_leaks(docs, benchmark).collect()] == [(0, 3, 1.0)]


def test_articles_of_two_layouts(spark):
    plain = ("<html><head><title>no</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/x>Home</a></li></ul></nav>"
             "<article><h1>A &amp; B</h1><p>First\n  <b>bold</b> text of the story.<p>Second part of it, with more words.</article>"
             "<footer>&copy; site</footer></body></html>")
    rows = spark.createDataFrame([(1, "u", plain), (2, "u", None), (3, "u", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(rows, train()).collect()}
    assert got == {1: "A & B\nFirst bold text of the story.\nSecond part of it, with more words.", 2: "", 3: ""}


def test_text_after_a_self_closed_svg_is_kept():
    page = '<p>One</p><svg class="i"/><p>Two</p><SVG><path d="M0"/>no</SVG><p>Three</p>'
    assert [text for _, text, _ in blocks(page)] == ["One", "Two", "Three"]


def test_language_model_prefers_the_target_style(spark):
    rng = random.Random(2)
    docs = make_docs(spark, [" ".join(rng.choices("red green blue" .split() if i % 2 else "one two three".split(), k=40)) for i in range(80)] + [None, ""])
    targets = spark.createDataFrame([(i,) for i in range(1, 40, 2)], "doc_id long")
    score = {r.doc_id: r.score for r in score_difference(docs, targets).collect()}
    assert min(score[i] for i in range(41, 80, 2)) > max(score[i] for i in range(40, 80, 2))
    assert score[80] == score[81] == 0


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_language_model_counts_every_word(spark, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(language_model, "FREQUENT_BIGRAMS", max(1, frequent))
    rng = random.Random(6)
    texts = [" ".join(rng.choices("abcdefghij", range(1, 11), k=rng.randint(1, 30))) for _ in range(60)]
    wanted = set(range(0, 60, 3))
    words, pairs = ([Counter(), Counter()] for _ in range(2))
    for i, text in enumerate(texts):
        side, sequence = int(i not in wanted), text.split()
        words[side].update([None, *sequence])
        pairs[side].update(zip([None, *sequence], sequence))
    distinct = len((words[0] | words[1]).keys() - {None})

    def chance(side, before, word):
        single = (words[side][word] + 1) / (words[side].total() - words[side][None] + distinct)
        return (pairs[side][before, word] + 50 * single) / (words[side][before] + 50)

    got = {r.doc_id: r.score for r in score_difference(make_docs(spark, texts), spark.createDataFrame([(i,) for i in wanted], "doc_id long")).collect()}
    for i, text in enumerate(texts):
        steps = list(zip([None, *text.split()], text.split()))
        assert got[i] == pytest.approx(sum(np.log(chance(0, *s) / chance(1, *s)) for s in steps) / len(steps))


def test_license_notices(spark):
    rng = random.Random(4)
    docs = make_docs(spark, [prose(rng, 70) + "\nReleased under the MIT License.\n" + prose(rng, 9), prose(rng, 50), None, "",
                             "This work is licensed under the GNU General Public License, version 3."])
    assert {(r.doc_id, r.license) for r in find_licenses(docs).collect()} == {(0, "MIT"), (4, "GPL-3.0")}


def test_license_texts_and_variants(spark):
    rng = random.Random(11)
    full = all_notices()
    names = ["MIT", "Apache-2.0", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"]
    header = "\n".join(f" * {line}" for line in full["Apache-2.0"][1].splitlines())
    docs = make_docs(spark, [*[prose(rng, 30) + "\n" + full[name][-1] + prose(rng, 30) for name in names],
                             "Released under the MIT License", "(Distributed under the MIT License.)", header])
    got = {(r.doc_id, r.license) for r in find_licenses(docs).collect()}
    assert got == {*enumerate(names), (6, "MIT"), (7, "MIT"), (8, "Apache-2.0")}


def test_every_separate_license_notice(spark):
    docs = make_docs(spark, ["Licensed under the Apache License, Version 2.0 and released under the MIT License.",
                             "Released under the MIT License. one two Released under the MIT License."])
    got = sorted((r.doc_id, r.license, r.word) for r in find_licenses(docs).collect())
    assert got == [(0, "Apache-2.0", 0), (0, "MIT", 8), (1, "MIT", 0), (1, "MIT", 7)]


def test_license_texts_are_read_from_a_zip(tmp_path):
    package = Path(license_scan.__file__).parents[1]
    archive = shutil.make_archive(str(tmp_path / "library"), "zip", package.parent, package.name)
    code = "import json; from basketry.llm import license_scan as x; print(json.dumps([x.__file__, x.all_notices()]))"
    place, found = json.loads(subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=os.environ | {"PYTHONPATH": archive},
                                             capture_output=True, text=True, check=True).stdout)
    assert place.startswith(archive) and found == all_notices()
