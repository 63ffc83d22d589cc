"""The manifest's hashes and proofs against a plain tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from firmlens.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, root int"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree(nodes):
    """The root of a list of hashes, and every hash's siblings from the bottom up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(members):
            for leaf_no in below:
                proofs[leaf_no] += nodes[i ^ 1 : (i ^ 1) + 1]
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], proofs


@pytest.fixture(params=[256, 4])
def block(request, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK", request.param)
    monkeypatch.setattr(manifest, "_LEVELS", request.param.bit_length() - 1)


def test_manifest_equals_a_plain_tree(spark, block):
    sizes = {None: 1, "": 2, "de": 21, "en": 300, "z": 16, "é": 5}
    rows = [(i * 6 + k, None if i % 5 else "web", lang, i if i % 3 else None, None if i % 7 == 0 else "tä xt" * i, "other", 1) for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[30], rows[30], (None, None, "de", None, None, "other", 1)]
    expected, tops = [], []
    for lang in sizes:
        mine = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        top, proofs = tree([leaf(r) for r in mine])
        tops.append(top)
        expected += [(r[0], leaf(r), top, proof, len(tops) - 1) for r, proof in zip(mine, proofs)]
    root, upper = tree(tops)
    expected = [(i, own, top, root, "".join(proof + upper[at])) for i, own, top, proof, at in expected]

    found = manifest.manifest(spark.createDataFrame(rows, SCHEMA).repartition(3), {"other": manifest.row_hash(n_chars=F.lit(-1))})
    found = found.withColumn("back", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("wrong", manifest.folded(F.col("other"), F.col("path")))
    found = found.withColumn("joined", manifest.siblings(F.col("path"))).collect()
    order = lambda rows: sorted(rows, key=str)
    assert order((r.doc_id, r.leaf, r.subroot, r.root, r.joined) for r in found) == order(expected)
    assert all(r.back == root and r.wrong != root for r in found)


def test_manifest_of_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0
