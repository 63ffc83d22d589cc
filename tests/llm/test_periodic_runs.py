"""Runs of repeating words against the definition, tried word by word."""

import random
from hashlib import sha256

import numpy as np
import pytest

from firmlens.llm import periodic_runs
from firmlens.llm.common_extensions import CommonExtensions


def plain_runs(words):
    """(start, length, period) of all runs, by trying every period at every place."""
    best = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - i >= max(12, 2 * q):
                best.setdefault((i, end + q - i), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in best.items())


def made_up(seed):
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice([5, 12, 40, 150]):
        some = draw.choices("abcdefgh"[: draw.randint(1, 8)], k=draw.randint(1, 14))
        words += some * draw.randint(1, 6)
    return words


def test_common_extensions_equal_comparing():
    draw = np.random.default_rng(3)
    for n, top in [(2, 2), (14, 1), (60, 2), (300, 1), (400, 3), (500, 40)]:
        codes = np.concatenate([draw.integers(1, top + 1, n), [0]]).astype(np.uint64)
        a, b = draw.integers(0, n + 1, (2, 300))
        a, b = a[a != b], b[a != b]
        expected = [next(k for k in range(n + 1) if codes[x + k] != codes[y + k]) for x, y in zip(a, b)]
        assert CommonExtensions(codes)(a, b).tolist() == expected


@pytest.mark.parametrize("pairs", [1 << 20, 20])
def test_runs_equal_the_definition(spark, monkeypatch, pairs):
    monkeypatch.setattr(periodic_runs, "PAIRS", pairs)
    texts = {i: "\t ".join(made_up(i)) for i in range(300)} | {900: None, 901: "", 902: " \n", 903: "é " * 5000, 904: "x y " * 5 + "\n"}
    rows = [(i, text, "other") for i, text in texts.items()] + [(None, "a " * 12, "other"), (904, texts[904], "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = periodic_runs.periodic_runs(docs)
    summary = sorted(map(tuple, periodic_runs.run_summary(found).collect()), key=str)
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = plain_runs(words) if len(words) != 5000 else [(0, 5000, 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        start, length, q = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        expected.append((i, len(runs), start, length, q, runs and 1000 * length // q or None, *(sha256(x.encode()).hexdigest() for x in (lines, kept))))
    assert summary == sorted(expected, key=str)
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0
