"""Repeated passages, the filter audit and spelling variants against brute force on small made-up documents."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from wellspring.llm import repeated_passages, spelling
from wellspring.llm.filter_audit import count_failures, filter_interactions
from wellspring.llm.repeated_passages import remove_repeated_passages
from wellspring.llm.spelling import spelling_variants
from wellspring.llm.word_index import repeated_spans

SCHEMA = "doc_id long, text string, source string, place long, seed long, n long, part string, mask int"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Shared passages between other words, a periodic and a long text, null, empty and repeated rows; columns named like internal ones."""
    rng = random.Random(6)
    words = lambda n: [rng.choice(["Aé", "b", "cc", "d#", "E", "f"]) + str(rng.randrange(40)) for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 60, 200)]
    texts = [None, "", " \n", "one", " ".join(["ha"] * 90), " ".join(words(20_000)), "Ünï cödé"]
    for i in range(40):
        texts.append("\t ".join([*words(rng.randrange(60)), *passages[i % 5], *words(rng.randrange(60)), *passages[i % 3]]))
    found = [(i, t, [None, "web", "", "book"][i % 4], 1, 1, 1, "x", 1) for i, t in enumerate([*texts, texts[9], texts[12]])]
    return [*found, found[11], (None, "no id", None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_an_index_finds_every_repeated_window():
    rng = np.random.default_rng(1)
    for _ in range(60):
        size, letters = int(rng.integers(2, 7)), int(rng.integers(1, 6))
        parts = [rng.integers(1, letters + 1, int(rng.integers(size, 3 * size))) for _ in range(int(rng.integers(1, 12)))]
        lengths = np.array([len(p) for p in parts])
        begin = np.cumsum(lengths + 1) - lengths - 1
        windows = Counter(tuple(p[i : i + size]) for p in parts for i in range(len(p) - size + 1))
        expected, got = set(), set()
        for b, p in zip(begin, parts):
            expected |= {b + i + k for i in range(len(p) - size + 1) if windows[tuple(p[i : i + size])] > 1 for k in range(size)}
        for _, start, end in zip(*repeated_spans(np.concatenate([np.r_[p, 0] for p in parts]), begin, begin + lengths, size)):
            got |= set(range(start, end))
        assert got == expected


@pytest.mark.parametrize("crowd, indexed", [(500, 8000), (2, 20)])
def test_repeated_passages_match_counting_every_window(docs, rows, monkeypatch, crowd, indexed):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "INDEXED", indexed)
    texts = [(r[0], (r[1] or "").encode().split()) for r in rows]
    windows = Counter(tuple(t[i : i + 35]) for _, t in texts for i in range(len(t) - 34))
    expected = Counter()
    for doc_id, t in texts:
        gone = {i + k for i in range(len(t) - 34) if windows[tuple(t[i : i + 35])] > 1 for k in range(35)}
        expected[doc_id, len(t), len(gone), b" ".join(w for i, w in enumerate(t) if i not in gone)] += 1
    assert Counter((r["doc_id"], r["n_words"], r["n_removed"], bytes(r["kept"])) for r in remove_repeated_passages(docs).collect()) == expected


def audited(rows: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Every order applied to every document in turn."""
    fails, out, total = {}, defaultdict(lambda: [0] * 6), Counter()
    for i, (doc_id, text, *_) in enumerate(rows):
        text = text or ""
        words, smaller = text.encode().split(), [r for r in rows if r[0] is not None and (doc_id is None or r[0] < doc_id) and (r[1] or "") == text]
        marks = [len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text), bool(set(text) & set("#$%&*|")), bool(smaller)]
        fails[i] = {f for f, mark in zip("ABCDE", marks) if mark}
    for order in permutations("ABCDE"):
        for i, row in enumerate(rows):
            part, gone = row[2] or "", False
            for step, f in enumerate(order, 1):
                found = out[part, "".join(order), step]
                hit = f in fails[i]
                found[0] += not hit and not gone
                found[1] += hit and not gone
                found[2] += hit and gone
                found[3] += fails[i] == {f}
                found[4] += hit and not gone and labels.get(row[0], (0, 0))[0] == 1
                found[5] += hit and not gone and labels.get(row[0], (0, 0))[1] == 1
                total[part, f] += hit and not gone
                gone |= hit
    return {key: (*found, total[key[0], key[1][key[2] - 1]]) for key, found in out.items()}


def test_filter_audit_takes_back_originals_when_smaller_ids_arrive(spark, rows, tmp_path):
    labels = {i: (i % 2, int(i % 3 == 0)) for i in range(0, 40, 2)}
    marks = spark.createDataFrame([(i, *x) for i, x in labels.items()], "doc_id long, quality int, toxic int")
    half = len(rows) // 2
    for some, arrived in ((rows[half:], rows[half:]), (rows[:half], rows)):  # larger ids first
        spark.createDataFrame(some, SCHEMA).repartition(3).write.mode("append").parquet(f"{tmp_path}/documents")
        counted = count_failures(spark, f"{tmp_path}/documents", marks, f"{tmp_path}/audit", files_per_batch=2)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_interactions(counted).collect()}
        assert got == audited(arrived, labels)


@pytest.mark.parametrize("region", [20_000, 30])
def test_spelling_variants_match_comparing_all_words(spark, monkeypatch, region):
    monkeypatch.setattr(spelling, "REGION", region)
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdeéñÀ", k=rng.randint(5, 9))) for _ in range(60)] + ["x" * 80, "x" * 81]
    texts = [None, "", "a b"]
    for stem in stems:
        at = rng.randrange(len(stem))
        texts += [f"{stem.upper() if stem.isascii() else stem}, " * rng.choice([5, 30, 200]), f"{stem[:at]}{stem[at + 1:]} " * rng.choice([4, 5, 6]), f"{stem[:at]}z{stem[at + 1:]}-" * rng.choice([5, 25])]
    count: Counter = Counter()
    for text in texts:
        for word in "".join(c if c.isalpha() else " " for c in text or "").split():
            count["".join(c.lower() if c.isascii() else c for c in word)] += 1
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    expected = {}
    for word, n in count.items():
        others = sorted((-count[other], other) for other in count if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 5 * n else None
        expected[word] = (form, n, len(others), count.get(form))
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r["word"]: r for r in spelling_variants(frame).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == expected
    for word, r in got.items():
        while expected[word][0]:
            word = expected[word][0]
        assert r["root"] == word


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    empty.write.parquet(f"{tmp_path}/documents")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counted = count_failures(spark, f"{tmp_path}/documents", labels, f"{tmp_path}/audit")
    assert [r.count() for r in (remove_repeated_passages(empty), spelling_variants(empty), filter_interactions(counted))] == [0, 0, 0]
