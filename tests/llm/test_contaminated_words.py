"""Benchmark passages in documents against a search word by word, in several scripts and with a one-word item."""

import random
import re

from firmlens.llm import decontamination

WORDS = "Alpha BETA gamma Δέλτα ΟΔΟΣ ΣΟΦΟΣ Straße ÉTÉ été İstanbul k K слово Слово 漢字 x1 42 don't".split()


def words(text):
    lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def made_up(draw, n):
    return "".join(draw.choice(WORDS) + draw.choice([" ", ", ", "'", "\n"]) for _ in range(n))


def test_hits_equal_a_search_word_by_word(spark):
    draw = random.Random(8)
    items = {str(i): made_up(draw, n) for i, n in enumerate([13, 20, 40, 15, 4])} | {"one": "ΟΔΟΣ", "upper": "ΣΟΦΟΣ' ΟΔΟΣ'Σ ΕΡΓΟΣ' " * 6, "null": None, "empty": "..."}
    texts = {i: made_up(draw, 60) for i in range(30)} | {40: items["upper"], 41: items["upper"].swapcase(), 42: None, 43: items["1"].lower(), 44: made_up(draw, 30) + items["2"][20:] + made_up(draw, 9)}
    expected = {}
    for i, text in texts.items():
        mine, hit, met = words(text), set(), set()
        for item, passage in items.items():
            theirs = words(passage)
            size = min(13, len(theirs))
            windows = {tuple(theirs[k : k + size]) for k in range(len(theirs) - size + 1)} if theirs else set()
            for k in range(len(mine) - size + 1 if windows else 0):
                if tuple(mine[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    met.add(item)
        expected[i] = (len(mine), len(hit), sorted(met), bool(hit) and 20 * len(hit) >= len(mine))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for without in ([], ["one", "4"]):
        kept = {k: v for k, v in items.items() if k not in without}
        benchmark = spark.createDataFrame(list(kept.items()), "item_id string, text string")
        found = {r.id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(documents, benchmark).collect()}
        if not without:
            assert found == expected
    assert found[40][3] and found[40][1] == found[40][0]
