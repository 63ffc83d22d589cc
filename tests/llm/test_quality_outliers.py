"""Verdicts on documents of small, new and repeated sources. All texts are made up for the test."""

import random

from firmlens.llm.quality_outliers import judged


def clean(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(draw.randint(60, 200)))


def junk(seed: int) -> str:
    return " ".join(f"{word}$$##||" for word in clean(seed).split())


def test_small_sources_are_judged_by_their_language(spark):
    rows = [(i, "en", "large", clean(i)) for i in range(260)]
    rows += [(1000, "en", "new", junk(1000)), (1001, "en", "small", clean(1001)), (1002, "en", None, clean(1002))]
    # Two equal rows, and one without an id.
    rows += [(2000, "en", "large", clean(2000))] * 2 + [(None, "en", "large", clean(2001))]
    found = judged(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).collect()
    assert len(found) == len(rows)
    kept = {row.id: row.kept for row in found}
    assert not kept[1000]
    assert kept[1001] and kept[1002] and kept[2000] and kept[None]
    assert sum(row.kept for row in found) > 0.97 * len(rows)
