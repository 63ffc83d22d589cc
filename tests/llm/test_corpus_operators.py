"""Corpus operators on small made-up rows, with nulls, empty texts, copies and clashing column names."""

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from firmlens.llm import decontamination, jaccard_join, language_id, main_text, neural_scores, packing, perfect_hash, personal_data, quality_outliers, repeated_text, token_store
from firmlens.llm.suffix_groups import suffix_array
from firmlens.llm.tokens import tokenizer_path

WORDS = [a + b for a in "ka lo mi tu re".split() for b in "na se po di ru".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, n long"


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts():
    long = prose(1, 3000)
    changed = long.split()
    changed[700] = "other"
    rows = [None, "", "   \n ", "one", "one", "One", prose(2, 80), prose(2, 80), prose(3, 90) + "\n" + prose(3, 90), long, " ".join(changed), "écrit à jo.do@mail.example.org, +1 (555) 010-2030 ou 10.0.0.7"]
    return dict(enumerate(rows, 10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None if i % 3 else "s", None, "clash", 5) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


def test_jaccard_join_equals_all_pairs(docs, texts, empty):
    rule = jaccard_join.Threshold(3, 90, 100)
    sets = {}
    for i, text in texts.items():
        w = [x.lower() for x in words(text)]
        sets[i] = {tuple(w[k : k + 3]) for k in range(len(w) - 2)} or ({tuple(w)} if w else set())
    part = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = {i: low if c == high else c for i, c in part.items()}
    found = {r.id: (r.size, r.component) for r in jaccard_join.near_duplicates(docs, rule).collect()}
    assert found == {i: (len(sets[i]), part[i]) for i in sets}
    assert jaccard_join.near_duplicates(empty, rule).count() == 0


def test_quality_counts_and_verdicts(spark, docs, empty):
    found = {r.id: r for r in quality_outliers.judged(docs).collect()}
    assert (found[10].n_words, found[10].kept, found[10].base_failed) == (0, False, True)
    assert (found[18].n_words, found[18].n_dup_lines, found[18].n_repeat_words, found[18].base_failed) == (180, 1, 180, True)
    assert quality_outliers.judged(empty).count() == 0
    rows = [(i, prose(i, 120), "xx", "s", 0, "", 0) for i in range(60)] + [(99, " ".join(w + "%%%" for w in prose(9, 120).split()), "xx", "s", 0, "", 0)]
    kept = {r.id for r in quality_outliers.judged(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == set(range(60))


def test_decontamination_marks_shared_words(spark, empty):
    item, short = prose(5, 20), "only three words"
    rows = [(1, prose(6, 30) + " " + item.upper() + "!"), (2, prose(7, 30)), (3, " ".join(item.split()[:12])), (4, None), (5, "These are Only three words."), (6, item)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, short), (3, None), (None, item), (1, item)], "item_id long, text string")
    found = {r.id: (r.n_hit, r["items"], r.contaminated) for r in decontamination.contamination(documents, benchmark).collect()}
    assert found == {1: (20, ["1"], True), 2: (0, [], False), 3: (0, [], False), 4: (0, [], False), 5: (3, ["2"], True), 6: (20, ["1"], True)}
    assert decontamination.contamination(documents, benchmark.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(empty, benchmark).count() == 0


def encoded(text, end):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids + [end]


def test_token_store_round_trip(spark, docs, texts, tmp_path):
    path = str(tmp_path / "store")
    token_store.write_store(docs, path, tokenizer_path(), end=1)
    ids = {i: encoded(t, 1) for i, t in texts.items()}
    start = 0
    found = {r.key: (r.start, r.n_ids, r.crc32) for r in token_store.read_store(spark, path).collect()}
    for i in sorted(ids):
        assert found[i] == (start, len(ids[i]), zlib.crc32(np.array(ids[i], "<u4").tobytes()))
        start += len(ids[i])
    asked = spark.createDataFrame([(12,), (19,), (5,), (999,), (None,)], "doc_id long")
    assert {r.key: r.ids for r in token_store.fetch(spark, path, asked).collect()} == {12: ids[12], 19: ids[19]}


def test_token_store_with_repeated_and_missing_keys(spark, tmp_path):
    rows = [(1, "one"), (1, "one"), (1, "two words"), (None, "three"), (None, None), (2, "four"), (3, "five")]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "store"), tokenizer_path(), end=1)
    stored = token_store.read_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [r.key for r in stored] == [None, None, 1, 1, 1, 2, 3]
    assert all(a.start + a.n_ids == b.start for a, b in zip(stored, stored[1:]))
    asked = spark.createDataFrame([(1,), (3,), (4,), (None,)], "doc_id long")
    found = token_store.fetch(spark, str(tmp_path / "store"), asked).collect()
    sums = sorted((r.key, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found)
    assert sums == sorted((r.key, r.crc32) for r in stored if r.key in (1, 3))


def test_perfect_hash_is_minimal():
    keys = np.random.default_rng(0).integers(-(2**62), 2**62, 5000)
    assert sorted(perfect_hash.PerfectHash.build(keys).numbers(keys)) == list(range(5000))


def test_packing_keeps_every_id_within_limits(docs, texts, empty):
    limits = packing.Limits(tokens=64, segments=3, loss=50)
    rows = packing.pack_texts(docs, limits, tokenizer_path(), end=2).collect()
    for i, text in texts.items():
        pieces = sorted((r.start, r.length) for r in rows if r.doc_id == i)
        assert [s for s, _ in pieces] == list(np.cumsum([0] + [n for _, n in pieces])[:-1])
        assert sum(n for _, n in pieces) == len(encoded(text, 2))
    for sequence in {r.sequence_id for r in rows}:
        own = [r for r in rows if r.sequence_id == sequence]
        assert sum(r.length for r in own) <= 64 and len(own) <= 3 and sum(r.n_loss for r in own) <= 50
    assert packing.pack_texts(empty, limits, tokenizer_path(), end=2).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    make = lambda seed, letters: " ".join("".join(random.Random(seed * 99 + k).choices(letters, k=5)) for k in range(40))
    rows = [(i, make(i, "abcde" if i % 2 else "vwxyz"), "aa" if i % 2 else "zz") for i in range(80)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.learn(labelled.where("doc_id < 60"), language_id.Training(steps=60))
    found = {r.id: r.lang_pred for r in language_id.identify(labelled.where("doc_id >= 60"), network).collect()}
    assert found == {i: lang for i, _, lang in rows if i >= 60}
    assert {r.id: r.lang_pred for r in language_id.identify(docs, network).collect()}[10] == "und"
    assert language_id.learn(empty) is None


def test_personal_data_spans_and_mask(docs, texts, empty):
    found = {r.id: [(s.kind, texts[r.id][s.start : s.end]) for s in r.base] for r in personal_data.personal_spans(docs).collect()}
    assert found[21] == [("email", "jo.do@mail.example.org"), ("phone", "+1 (555) 010-2030"), ("ip", "10.0.0.7")]
    assert found[10] == []
    masked = {r.doc_id: r.text for r in personal_data.masked(docs).collect()}
    assert masked[21] == "écrit à [email], [phone] ou [ip]" and masked[10] is None and masked[19] == texts[19]
    assert personal_data.masked(empty).columns == empty.columns


def test_scores_beat_single_tokens(spark, empty):
    rows = [(i, " ".join(f"a{k} b{k}" for k in random.Random(i).choices(range(9), k=200))) for i in range(40)] + [(98, None), (99, "never seen")]
    documents = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r for r in neural_scores.scored(documents, documents.where("id < 30")).collect()}
    assert all(found[i].score > found[i].base_score for i in range(30, 40))
    assert (found[98].n_tokens, found[99].n_tokens, found[99].n_known) == (1, 3, 1)
    assert neural_scores.scored(documents, documents.limit(0)).where("isnan(score)").count() == 0


def test_rare_words_are_scored_by_context(spark):
    draw = random.Random(5)
    common = [f"common{i}" for i in range(1500)] * 190
    pairs = [f"{side} {side}{i}" for side in ("left", "right") for i in range(200)] * 180
    draw.shuffle(common)
    draw.shuffle(pairs)
    training = [" ".join(some[i::60]) for some in (common, pairs) for i in range(60)]
    asked = [" ".join(f"{before} {word}{i}" for i in range(200)) for before, word in (("left", "left"), ("right", "left"), ("right", "right"), ("left", "right"))]
    rows = spark.createDataFrame(list(enumerate(training + asked)), "id long, text string").coalesce(1)
    found = {r.id: r for r in neural_scores.scored(rows.where("id >= 120"), rows.where("id < 120")).collect()}
    right, wrong = found[120].score + found[122].score, found[121].score + found[123].score
    assert all(r.n_known == r.n_tokens for r in found.values()) and right > wrong + 20


def test_rarer_words_share_entries_but_keep_their_counts(spark):
    draw = random.Random(8)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(300)) for _ in range(40)]
    # One id twice and one missing: rows are scored on their own.
    rows = spark.createDataFrame(list(enumerate(texts)) + [(39, "w1 w2 never"), (None, "never w2999"), (98, None)], "id long, text string")
    training, plain = rows.where("id < 30"), neural_scores.Shape()
    few = neural_scores.Shape(own=20, shared=16)
    shared, own = ([tuple(r) for r in neural_scores.scored(rows, training, shape).collect()] for shape in (few, plain))

    def facts(found):
        return sorted((str(r[0]), *r[1:4], round(r[4], 6)) for r in found)

    assert facts(shared) == facts(own) and len(shared) == 43
    counts = neural_scores.count_tokens(training)
    entries, highest, words = neural_scores._entries(counts, few)
    assert entries.count() <= 20 + 16 and highest > 0 and words == counts.count()
    assert sum(r[5] for r in shared if r[1] > 100) > sum(r[4] for r in shared if r[1] > 100) - 100


def test_main_text_without_surroundings():
    page = """<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav><div id="cookie-notice">We use cookies.</div>
    <article><h1>Salt &amp; sea</h1><p>First <b>part</b>.<p>Second&nbsp;part.<aside>Advert</aside></article>
    <section class="comments"><p>Nice one, thanks for writing it.</p></section><script>var t="</p>";</script><footer>End</footer>"""
    assert main_text.main_text(page) == "Salt & sea First part. Second part."
    assert main_text.main_text("<nav>Menu</nav>") == "" and main_text.main_text("plain text") == "plain text"


def test_suffix_array_equals_sorting():
    draw = random.Random(4)
    for _ in range(500):
        text = [draw.randint(1, 3) for _ in range(draw.randint(0, 12))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("largest", [5000, 1])
def test_repeated_text_equals_brute_force(spark, docs, texts, empty, largest):
    extra = {30: prose(1, 3000)[500:900] + " tail", 31: "x" + prose(1, 3000)[450:700] + prose(2, 60), 32: "ab" * 200}
    every = docs.select("doc_id", "text").union(spark.createDataFrame(list(extra.items()), "doc_id long, text string"))
    seen, expected = set(), {}
    for i, text in sorted((texts | extra).items()):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    found = repeated_text.without_repeats(every, repeated_text.Repeats(largest=largest)).collect()
    assert {r.id: bytes(r.kept) for r in found} == expected
    assert repeated_text.without_repeats(empty).count() == 0


def test_first_of_repeated_rows_keeps_its_text(spark):
    text = prose(6, 60)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (None, prose(7, 60))], "doc_id long, text string")
    found = sorted((r.id or 0, bytes(r.kept).decode()) for r in repeated_text.without_repeats(rows).collect())
    assert found == sorted([(0, text), (0, prose(7, 60)), (1, ""), (1, "")])


def test_pipeline_on_smallest_data(spark):
    pieces = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert pieces.count() > 0


def test_pipeline_tells_rows_with_one_id_apart(spark):
    mail = "Write to jo.do@mail.example.org today. "
    texts = [prose(s, 120) for s in range(40)]
    rows = [(i, t, "xx", "s", len(t)) for i, t in enumerate(texts)] + [(None, mail + prose(50, 120), "xx", "s", 1), (None, prose(51, 120), "xx", "s", 1), (7, texts[7], "xx", "s", 1), (7, prose(52, 120), "xx", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    apart = corpus_pipeline.near_duplicate_texts(spark, docs, source)
    assert apart.columns == docs.columns and sorted(r.text for r in apart.collect()) == sorted({r[1] for r in rows})
    assert corpus_pipeline.quality(spark, docs, source).where("doc_id is null").count() == 2
    clean = corpus_pipeline.personal_data_masked(spark, docs, source).collect()
    assert len(clean) == len(rows) and sum("[email]" in r.text for r in clean) == 1 and not any("@" in r.text for r in clean)
