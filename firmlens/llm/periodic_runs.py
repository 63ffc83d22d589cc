"""Runs of repeating words: stretches that say the same few words over and over.

A run is a stretch of words with smallest period q, at least ``SHORTEST`` words and two
periods long, that no neighbouring word continues.

Every run of period q covers a grid point i, a multiple of q, with i + q, so comparing
the words at neighbouring grid points of every period meets each run; this takes n/1 +
n/2 + n/3 + ... comparisons. Pairs that agree over some more words are extended both
ways in one step each by ``CommonExtensions``, and stretches as long as two periods are
runs. A run is met again at multiples of its period, with the same limits; the smallest
counts.

Documents are worked on in blocks, longest first, with a word of its own behind each, so
that no stretch crosses documents. Words are compared as 64-bit hashes.

Defined results for odd rows: a null or empty text has no words and no runs, and comes
back as an empty text; repeated rows and rows without an id each give a row. Other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlens.llm.common_extensions import CommonExtensions
from firmlens.llm.text_arrays import blocks, span_hashes, texts_of, words_of

SHORTEST = 12
#: Pairs of places extended at once; bounds a task's memory on texts that hardly vary.
PAIRS = 1 << 20


def _alike(codes: np.ndarray, a: np.ndarray, b: np.ndarray, words: int) -> np.ndarray:
    """Whether at least ``words`` words in a row agree around each pair of places."""
    count, last = np.zeros(len(a), np.int64), len(codes) - 1
    for step in (1, -1):
        alive = np.ones(len(a), bool)
        for k in range(words):
            at = step * k - (step < 0)
            alive = alive & (codes[np.clip(a + at, 0, last)] == codes[np.minimum(b + at, last)]) & (a + at >= 0)
            count += alive
    return count >= words


def _grid_pairs(codes: np.ndarray, owner: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i and periods q with q dividing i and equal words around i and i + q, in one text; some at a time."""
    places, periods, held = [], [], 0

    def kept() -> tuple[np.ndarray, np.ndarray]:
        a, q = np.concatenate(places), np.repeat([p for p, _ in periods], [n for _, n in periods])
        near = owner[a] == owner[a + q]
        a, q = a[near], q[near]
        # Less than this many words cannot make up a run together with its first period.
        near = _alike(codes, a, a + q, SHORTEST // 2)
        return a[near], q[near]

    # Texts are sorted by length, so those long enough for a period come first.
    reach = np.searchsorted(-sizes, -np.maximum(2 * np.arange(1, sizes[0] // 2 + 1), SHORTEST), "right")
    for q, n_texts in enumerate(reach.tolist(), 1):
        if not n_texts:
            break
        grid = codes[: ends[n_texts - 1] : q]
        same = np.flatnonzero(grid[1:] == grid[:-1])
        if len(same):
            places.append(same * q)
            periods.append((q, len(same)))
            held += len(same)
        if held > PAIRS:
            yield kept()
            places, periods, held = [], [], 0
    if held:
        yield kept()


def _extended(codes: np.ndarray, a: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place of the stretch around each pair (a, a + q) that repeats after q words, and the place behind it."""
    backwards = np.concatenate([codes[-2::-1], codes[-1:]])
    ahead = CommonExtensions(codes)(a, a + q)
    mirror = len(codes) - 1 - a
    behind = CommonExtensions(backwards)(mirror, mirror - q)
    return a - behind, a + q + ahead


def runs_of(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of a block of texts as rows (text, start, length, period), in that order.

    ``codes`` are the words of all texts behind each other, ``first`` each text's first word and the end.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= SHORTEST]
    found = np.zeros((0, 4), np.int64)
    if not len(order):
        return found
    sizes = sizes[order]
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes - 1
    owner = np.repeat(np.arange(len(order)), sizes + 1)
    # The last place of each text holds a word of its own.
    source = np.arange(ends[-1]) + np.repeat(first[order] - starts, sizes + 1)
    line = codes[np.minimum(source, len(codes) - 1)]
    line[ends - 1] = np.arange(len(order), dtype=line.dtype)
    for a, q in _grid_pairs(line, owner, ends, sizes):
        if not len(a):
            continue
        # Only texts with such pairs are indexed.
        texts, at = np.unique(owner[a], return_inverse=True)
        wide = sizes[texts] + 1
        new = np.cumsum(wide) - wide
        part = line[np.arange(wide.sum()) + np.repeat(starts[texts] - new, wide)]
        low, high = _extended(part, a - starts[texts][at] + new[at], q)
        long = high - low >= np.maximum(SHORTEST, 2 * q)
        at = at[long]
        rows = np.stack([order[texts[at]], low[long] - new[at], (high - low)[long], q[long]], axis=1)
        found = np.concatenate([found, rows])
        found = found[np.lexsort(found.T[::-1])]
        # Of rows with the same limits the first has the smallest period.
        found = found[np.concatenate([[True], (found[1:, :3] != found[:-1, :3]).any(axis=1)])[: len(found)]]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def _repeating_words(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words that lie in a run behind its first period."""
    steps = np.zeros(first[-1] + 1, np.int64)
    base = first[runs[:, 0]] + runs[:, 1]
    np.add.at(steps, base + runs[:, 3], 1)
    np.add.at(steps, base + runs[:, 2], -1)
    return np.cumsum(steps[:-1]) > 0


def periodic_runs(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, its runs (start, length and period in words) and its words with each run cut to one period."""

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            texts = texts_of(block.column("text"))
            begins, stops, first = words_of(texts)
            runs = runs_of(span_hashes(texts.hash_sums(), begins, stops), first)
            again = _repeating_words(runs, first)
            data, collapsed = texts.data.tobytes(), []
            for i in range(block.num_rows):
                words = data[texts.limits[i] : texts.limits[i + 1]].split()
                gone = again[first[i] : first[i + 1]]
                collapsed.append(b" ".join([w for w, out in zip(words, gone.tolist()) if not out] if gone.any() else words))
            limits = np.searchsorted(runs[:, 0], np.arange(block.num_rows + 1))
            spans = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(scanned, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_summary(found: DataFrame) -> DataFrame:
    """Figures of ``periodic_runs`` in flat columns: the number of runs, the longest one, and digests of runs and text.

    The longest run is the first of its length; its exponent is given in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    run = F.col("_longest")
    return found.withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-run["start"]).alias("start"), run["length"].alias("length"), (-run["period"]).alias("period"),
        F.floor(1000 * run["length"] / -run["period"]).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
