"""Removal of text that occurs earlier in the corpus, to the byte.

Every string of ``length`` bytes that also starts earlier is found, and all bytes
it covers are removed. Strings never cross documents.

1. Each string belongs to its *anchor*, the run of ``run`` bytes with the smallest
   hash inside it. Neighbouring strings with one anchor form a segment. Equal strings
   have equal anchors at equal places, so only segments of the same anchor can share any.
2. Of equal segments the first stays and the others are repeats. Repeats within one
   block of documents are settled before anything is shuffled, so a passage that
   very many documents share sends one row per block.
3. Different segments of one anchor agree around it up to some byte on either side.
   The bytes at which any two of them first differ are kept as a short string for
   each segment, and a suffix array of these strings, built by grouping, puts
   equal stretches next to each other.

Anchors with more than ``largest`` different segments are cut into single strings
instead, which step 2 settles in any number.

Defined results for odd rows: a null or empty text has no bytes and nothing removed;
a text shorter than ``length`` stays whole; a repeated text is removed whole from the
second on, also under the same id or without one. Other columns are ignored; an empty
table gives an empty result. Stretches are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.suffix_groups import suffix_array
from firmlens.llm.tables import corpus_table, with_row_ids, written
from firmlens.llm.text_arrays import Texts, blocks, mix, span_hashes, texts_of

_SEGMENT = "anchor long, content long, id long, start long, n long, lead long"
_NAMES = [f.split()[0] for f in _SEGMENT.split(", ")]
_SYMBOLS = 100_000


@dataclass(frozen=True)
class Repeats:
    """Sizes in bytes, and the largest group that is held in memory."""

    length: int = 100
    run: int = 32
    largest: int = 5000


def _segments(texts: Texts, ids: np.ndarray, rule: Repeats) -> list[np.ndarray]:
    """Segments of a block: anchor hash, content hash, id, start in the text, number of strings, bytes before the anchor."""
    size, span = len(texts.data), rule.length - rule.run + 1
    if size < rule.length:
        return [np.zeros(0, np.int64)] * 6
    sums = texts.hash_sums()
    at = np.arange(size - rule.run + 1)
    runs = span_hashes(sums, at, at + rule.run)
    # The smallest of each ``span`` runs, by running minima from either side of fixed cuts; ties go to the first.
    low = np.uint64(size.bit_length())
    ranked = runs >> low << low | at.astype(np.uint64)
    ranked = np.concatenate([ranked, np.full(-len(ranked) % span, np.iinfo(np.uint64).max)]).reshape(-1, span)
    ahead = np.minimum.accumulate(ranked, axis=1).ravel()
    behind = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    n = size - rule.length + 1
    anchor = (np.minimum(behind[:n], ahead[span - 1 : span - 1 + n]) & ((np.uint64(1) << low) - np.uint64(1))).astype(np.int64)
    owner = np.repeat(np.arange(len(ids)), np.diff(texts.limits))[:n]
    whole = at[:n] + rule.length <= texts.limits[owner + 1]
    change = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1]))
    first = np.flatnonzero(change)
    last = np.append(first[1:], n)
    first, last = first[whole[first]], last[whole[first]]
    content = span_hashes(sums, first, last + rule.length - 1)
    return [runs[anchor[first]].view(np.int64), content.view(np.int64), ids[owner[first]], first - texts.limits[owner[first]], last - first, anchor[first] - first]


def _settled(columns: list[np.ndarray]) -> list[np.ndarray]:
    """The first of equal segments stays; the rest are marked as repeats (lead -1) and spread over all anchors."""
    anchor, content, ids, start, n, lead = columns
    order = np.lexsort((start, ids, content))
    repeat = order[1:][content[order[1:]] == content[order[:-1]]]
    lead[repeat] = -1
    anchor = anchor.copy()
    anchor[repeat] = mix((ids[repeat] + 1).view(np.uint64)).view(np.int64)
    return [anchor, content, ids, start, n, lead]


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments sorted by anchor, content, id and start: repeats (lead -1), and first segments whose anchor has others."""
    last = held = None
    several = False
    for batch in batches:
        rows = np.stack([batch.column(name).to_numpy() for name in _NAMES])
        open_ = rows[:, rows[5] >= 0]
        if open_.shape[1]:
            before = np.concatenate([[[0], [0]] if last is None else last, open_[:2, :-1]], axis=1)
            again = (open_[:2] == before).all(axis=0)
            if last is None:
                again[0] = False
            last = open_[:2, -1:]
            firsts = open_[:, ~again] if held is None else np.concatenate([held, open_[:, ~again]], axis=1)
            same = np.append(firsts[0, 1:] == firsts[0, :-1], False)
            shared = same | np.append(several, same[:-1])
            held, several = firsts[:, -1:], bool(shared[-1])
            repeats = open_[:, again]
            repeats[5] = -1
            rows = np.concatenate([rows[:, rows[5] < 0], repeats, firsts[:, :-1][:, shared[:-1]]], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in rows], _NAMES)
    if held is not None and several:
        yield pa.RecordBatch.from_arrays([pa.array(row) for row in held], _NAMES)


def _compared(segments: DataFrame) -> DataFrame:
    return segments.repartition("anchor").sortWithinPartitions("anchor", "content", "id", "start").mapInArrow(_first_of_each, _SEGMENT)


@dataclass
class _Group:
    """Different segments of one anchor in order of id and start, with the columns that tell them apart."""

    ids: np.ndarray
    starts: np.ndarray
    first: np.ndarray
    n: np.ndarray
    columns: np.ndarray
    symbols: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple], rule: Repeats) -> _Group:
        side = rule.length - rule.run
        ids, starts, n, lead = (np.array([row[i] for row in rows], np.int64) for i in range(4))
        first = side - lead
        table = np.full((len(rows), side + rule.length), 256, ">u2")
        for line, begin, row in zip(table, first.tolist(), rows):
            line[begin : begin + len(row[4])] = np.frombuffer(row[4], np.uint8)
        kept = {*cls._branches(table[:, side:] + 0, side, 1), *cls._branches(table[:, :side][:, ::-1] + 0, side - 1, -1)}
        columns = np.array(sorted(kept), np.int64)
        return cls(ids, starts, first, n, columns, table[:, columns].astype(np.int64))

    @staticmethod
    def _branches(table: np.ndarray, origin: int, step: int) -> list[int]:
        """Columns in which any two rows first differ, walking away from the anchor."""
        raw = np.ascontiguousarray(table.astype(">u2"))
        order = sorted(range(len(raw)), key=[line.tobytes() for line in raw].__getitem__)
        differ = raw[order[1:]] != raw[order[:-1]]
        return [origin + step * c for c in np.unique(differ.argmax(axis=1)[differ.any(axis=1)]).tolist()]

    def repeats(self, ranks: np.ndarray, rule: Repeats) -> Iterator[tuple[int, int, int]]:
        """(id, start, number) of strings that an earlier segment has too. ranks: of the suffix at each symbol."""
        begins = np.arange(rule.length - rule.run + 1)
        low, high = np.searchsorted(self.columns, begins), np.searchsorted(self.columns, begins + rule.length)
        cuts = np.flatnonzero(np.append(True, (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(begins)]):
            u, need = int(low[a]), int(high[a] - low[a])
            if need:
                order = np.argsort(ranks[:, u])
                lines = self.symbols[order, u : u + need]
                fresh = np.append(True, (lines[1:] != lines[:-1]).any(axis=1))
            else:
                order, fresh = np.arange(len(self.ids)), np.arange(len(self.ids)) == 0
            lowest = np.minimum.reduceat(order, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
            for i in order[order != lowest].tolist():
                begin, end = max(a, int(self.first[i])), min(b, int(self.first[i] + self.n[i]))
                if begin < end:
                    yield int(self.ids[i]), int(self.starts[i]) + begin - int(self.first[i]), end - begin


def _sorted_groups(groups: list[_Group], rule: Repeats) -> pa.RecordBatch:
    """Repeats of several anchors by one suffix array over the strings of all their segments."""
    text: list[int] = []
    base = 2
    for group in groups:
        tagged = group.symbols + np.arange(len(group.columns)) * 257 + base
        text += np.concatenate([tagged, np.ones((len(tagged), 1), np.int64)], axis=1).ravel().tolist()
        base += len(group.columns) * 257
    ranks = np.empty(len(text), np.int64)
    ranks[suffix_array(text)] = np.arange(len(text))
    found: list[tuple[int, int, int]] = []
    at = 0
    for group in groups:
        shape = len(group.ids), len(group.columns) + 1
        found += group.repeats(ranks[at : at + shape[0] * shape[1]].reshape(shape), rule)
        at += shape[0] * shape[1]
    columns = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "start", "n"])


def repeated_spans(documents: DataFrame, rule: Repeats = Repeats()) -> DataFrame:
    """Stretches of the column text that occur earlier: id, start, end in bytes; they may overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in blocks(batches, "text"):
                columns = _settled(_segments(texts_of(batch.column("text")), batch.column("id").to_numpy(), rule))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)

    found = written(_compared(documents.mapInArrow(cut, _SEGMENT)), "segments")
    repeats = [found.where("lead < 0").select("id", "start", "n")]

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            rows = []
            for doc, text, parts in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "parts"))):
                data = text.encode()
                rows += [(p["anchor"], doc, p["start"], p["n"], p["lead"], data[p["start"] : p["start"] + p["n"] + rule.length - 1]) for p in parts]
            types = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["anchor", "id", "start", "n", "lead", "bytes"])

    parts = found.where("lead >= 0").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "n", "lead")).alias("parts"))
    texts = documents.join(parts.hint("shuffle_hash"), "id").mapInArrow(contents, "anchor long, id long, start long, n long, lead long, bytes binary")
    texts = written(texts, "segment-texts")
    large = written(texts.groupBy("anchor").count().where(F.col("count") > rule.largest).select("anchor"), "large-anchors")

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, rows, groups, symbols = None, [], [], 0
        for batch in batches:
            for key, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "start", "n", "lead", "bytes"))):
                if key != anchor and rows:
                    groups.append(_Group.of(rows, rule))
                    symbols += groups[-1].symbols.size + len(rows)
                    rows = []
                    if symbols > _SYMBOLS:
                        yield _sorted_groups(groups, rule)
                        groups, symbols = [], 0
                anchor = key
                rows.append(row)
        if rows:
            groups.append(_Group.of(rows, rule))
        if groups:
            yield _sorted_groups(groups, rule)

    some = texts.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor", "id", "start")
    repeats.append(some.mapInArrow(grouped, "id long, start long, n long"))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in blocks(batches, "bytes"):
                data = texts_of(batch.column("bytes"))
                n = batch.column("n").to_numpy()
                row = np.repeat(np.arange(len(n)), n)
                step = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                begin = data.limits[row] + step
                code = span_hashes(data.hash_sums(), begin, begin + rule.length).view(np.int64)
                ids, start = batch.column("id").to_numpy()[row], batch.column("start").to_numpy()[row] + step
                columns = _settled([code, code, ids, start, np.ones(len(row), np.int64), np.zeros(len(row), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _NAMES)

    cut_up = texts.join(large, "anchor", "left_semi").mapInArrow(single, _SEGMENT)
    repeats.append(_compared(cut_up).where("lead < 0").select("id", "start", "n"))
    spans = repeats[0].union(repeats[1]).union(repeats[2])
    return spans.select("id", "start", (F.col("start") + F.col("n") + rule.length - 1).alias("end"))


def without_repeats(documents: DataFrame, rule: Repeats = Repeats(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the bytes that stay."""
    rows = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = with_row_ids(rows, "doc", "id")
    spans = repeated_spans(rows.where("text is not null").select("id", "text"), rule)
    spans = spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, at, runs = (text or "").encode(), [], 0, 0
                begin = -1
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or begin < 0:
                        kept.append(data[at:start])
                        runs, begin = runs + 1, start
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                found.append((len(data), len(data) - len(left), runs, left))
            types = [pa.int64()] * 3 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *(pa.array(c, t) for c, t in zip(zip(*found), types))], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.join(spans.hint("shuffle_hash"), "id", "left").mapInArrow(cleaned, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicated_documents(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    found = without_repeats(corpus_table(spark, source, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
