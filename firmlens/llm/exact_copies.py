"""Exact copies of texts, found by an exchange of compressed fingerprints.

1. Every row is reduced to its id, a short fingerprint and the digest of its text.
   These small rows are dealt over senders.
2. A sender sorts its fingerprints and sends each owner those of the owner's range,
   Golomb coded: the gaps between sorted fingerprints take a few bits each.
3. An owner merges what it received and answers every sender with a bitmap that marks
   the fingerprints met more than once.
4. Only texts with a marked fingerprint are read again. They are grouped by all their
   bytes, counted before they are shuffled, so a text that very many rows share sends
   one row per task, and fingerprints that met by chance fall apart here.

Senders and owners grow with the square root of the number of rows, so messages keep
their size and no task holds more than a small part of the fingerprints.

Defined results for odd rows: a null text equals an empty one; of rows with equal text
the one with the largest id stays, of those with the same id or none exactly one; rows
without an id stay only if no copy has one. Other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table
from firmlens.session import WorkTables

#: Fingerprints in one message, on average.
MESSAGE = 256
#: Bits of a fingerprint beyond those that number the rows; each halves the texts suspected by chance.
SPARE_BITS = 10


def golomb_coded(values: np.ndarray) -> dict[str, int | bytes]:
    """Ascending numbers as gaps: the high part of each gap in unary, the low ``shift`` bits as they are."""
    gaps = np.diff(values, prepend=0)
    shift = max(0, int(values[-1] // len(values)).bit_length() - 1)
    ends = np.cumsum((gaps >> shift) + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    low = (gaps[:, None] >> np.arange(shift)) & 1
    return {"n": len(values), "shift": shift, "high": np.packbits(unary).tobytes(), "low": np.packbits(low.astype(np.uint8)).tobytes()}


def golomb_decoded(n: int, shift: int, high: bytes, low: bytes) -> np.ndarray:
    """The numbers behind ``golomb_coded``."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(high, np.uint8)))[:n]
    bits = np.unpackbits(np.frombuffer(low, np.uint8), count=n * shift).reshape(n, shift).astype(np.int64)
    gaps = (np.diff(ends, prepend=-1) - 1 << shift) + (bits << np.arange(shift)).sum(axis=1)
    return np.cumsum(gaps)


def _shared_fingerprints(rows: DataFrame, n_rows: int, bits: int, work: WorkTables) -> DataFrame:
    """The distinct values of ``mark`` (numbers of ``bits`` bits) that more than one of ``rows`` has."""
    parts = 1 << max(0, ceil(log2(max(1, n_rows / MESSAGE)) / 2))
    width = max(0, bits - parts.bit_length() + 1)

    def send(group: pa.Table) -> pa.Table:
        marks = np.sort(group.column("mark").to_numpy())
        owners, first = np.unique(marks >> width, return_index=True)
        messages = [golomb_coded(part - (owner << width)) for owner, part in zip(owners.tolist(), np.split(marks, first[1:]))]
        sender = group.column("sender")[0].as_py()
        return pa.Table.from_pylist([{"sender": sender, "owner": owner} | message for owner, message in zip(owners.tolist(), messages)], sent)

    def judge(group: pa.Table) -> pa.Table:
        lists = [golomb_decoded(*(row[c] for c in ("n", "shift", "high", "low"))) for row in group.to_pylist()]
        _, back, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
        answers = np.split(count[back] > 1, np.cumsum([len(x) for x in lists])[:-1])
        bitmaps = pa.array([np.packbits(a).tobytes() for a in answers], pa.binary())
        return pa.table({"sender": group.column("sender"), "owner": group.column("owner"), "met": bitmaps})

    def marked(group: pa.Table, answers: pa.Table) -> pa.Table:
        marks = np.sort(group.column("mark").to_numpy())
        _, sizes = np.unique(marks >> width, return_counts=True)
        bitmaps = answers.sort_by("owner").column("met").to_pylist()
        met = np.concatenate([np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size) for bitmap, size in zip(bitmaps, sizes.tolist())])
        return pa.table({"mark": pa.array(np.unique(marks[met.astype(bool)]), pa.int64())})

    sent = pa.schema([("sender", pa.int64()), ("owner", pa.int64()), ("n", pa.int64()), ("shift", pa.int64()), ("high", pa.binary()), ("low", pa.binary())])
    own = rows.select((F.col("row") % parts).alias("sender"), "mark")
    messages = own.groupBy("sender").applyInArrow(send, "sender long, owner long, n long, shift long, high binary, low binary")
    answers = messages.groupBy("owner").applyInArrow(judge, "sender long, owner long, met binary")
    found = own.groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(marked, "mark long")
    return work.write(found.distinct(), "shared")


def exact_copies(docs: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and the text's sha256."""
    work = WorkTables(docs.sparkSession, "exact-copies")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("hash"), F.sha2(text, 256).alias("text_sha256")).withColumn("row", F.monotonically_increasing_id())
    rows = work.write(rows, "rows")
    n_rows = rows.count()
    bits = min(62, max(1, n_rows).bit_length() + SPARE_BITS)

    def mark(hashed) -> F.Column:
        return F.shiftrightunsigned(hashed, 64 - bits).alias("mark")

    shared = _shared_fingerprints(rows.select("row", mark("hash")), n_rows, bits, work)
    suspects = docs.select(text.alias("text"), mark(F.xxhash64(text))).join(shared, "mark", "left_semi")
    groups = suspects.groupBy("text").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    groups = work.write(groups.select(F.sha2("text", 256).alias("text_sha256"), "group_size"), "groups")
    # Counted down to one row for each text before the join, so that no task gets all copies of one.
    last = rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("last"))
    stays = work.write(groups.join(last, "text_sha256"), "stays")
    return rows.join(stays, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("row") == F.col("last.row"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, source: str) -> DataFrame:
    """The exact copies among all documents; of equal texts the one with the largest doc_id stays."""
    return exact_copies(corpus_table(spark, source, "documents"))
