"""Near duplicates: sets that share many tiles are compared once."""

import random

from firmlens.llm import jaccard_join


def test_sets_are_compared_once_for_each_head(spark, monkeypatch):
    # Made-up texts: each replaces one in 50 words of a common text, so their three-word sets are alike but do not link.
    draw, made, pairs = random.Random(4), [], jaccard_join.met_at_heads
    texts = [" ".join(f"x{n}y{i}" if draw.random() < 0.02 else f"w{i}" for i in range(3000)) for n in range(12)]

    def counted(members, *rest):
        found = pairs(members, *rest)
        made.append((found.count(), members.select("head").distinct().count(), members.agg({"tiles": "sum"}).first()[0]))
        return found

    monkeypatch.setattr(jaccard_join, "met_at_heads", counted)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = jaccard_join.near_duplicates(documents, jaccard_join.Threshold(3, 90, 100)).collect()
    assert {r.id: r.component for r in found} == {i: i for i in range(12)}
    (rows, heads, tiles), = made
    assert 0 < rows <= heads * 12 * 11 // 2 < tiles
