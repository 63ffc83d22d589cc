"""Exact copies against grouping in plain Python, and the coding of fingerprints."""

from hashlib import sha256

import numpy as np
import pytest

from firmlens.llm import exact_copies

SCHEMA = "doc_id long, text string, row long, mark string"


@pytest.mark.parametrize("top", [1, 50, 10**6, 2**60])
def test_coded_numbers_come_back(top):
    draw = np.random.default_rng(top % 97)
    for n in (1, 2, 7, 300):
        values = np.sort(draw.integers(0, top, n))
        coded = exact_copies.golomb_coded(values)
        assert (exact_copies.golomb_decoded(**coded) == values).all()
        assert len(coded["high"]) <= 3 * n / 8 + 2


@pytest.mark.parametrize("message", [256, 2])
@pytest.mark.parametrize("spare", [10, -7])
def test_copies_equal_grouping(spark, monkeypatch, message, spare):
    # With few bits most fingerprints meet by chance, and only the texts tell rows apart.
    monkeypatch.setattr(exact_copies, "MESSAGE", message)
    monkeypatch.setattr(exact_copies, "SPARE_BITS", spare)
    texts = [None, "", " ", "a", "A", "a\n", "long text " * 3000, "é", "é"]
    rows = [(i, texts[i % 9] if i % 4 else f"only {i}", 1, "x") for i in range(1, 400)] + [(7, "same id", 1, "x"), (7, "same id", 1, "x"), (None, "same id", 1, "x"), (None, "no id", 1, "x"), (None, "no id", 1, "x")]
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    found = exact_copies.exact_copies(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    key = lambda r: (str(r[0]), r[4], r[3])
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        stays = ids.index(keep)
        expected += [(i, keep, len(ids), at == stays, sha256(text.encode()).hexdigest()) for at, i in enumerate(ids)]
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0
