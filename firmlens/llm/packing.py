"""Packing of token ids into training sequences under several limits at once.

Each sequence is a bin with three capacities: tokens, segments and tokens that
bear loss. Of the pieces that fit, the one whose needs have the largest dot
product with what the bin has left goes in next, so a bin short of segments gets
long pieces and one short of loss gets prompts. Where no piece fits whole, the
largest is cut to fill the bin. A task packs the documents of its own partition
in groups, carrying what is left from group to group; its last tokens go into
sequences whose lengths are powers of two, which need no padding.

Defined results for odd rows: a null or empty text has the closing id alone; a
document longer than a sequence is cut. Rows with equal ids are packed one by
one. Other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table
from firmlens.llm.text_arrays import blocks
from firmlens.llm.tokens import encoder, tokenizer_path

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, n_loss long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What a sequence can hold."""

    tokens: int = 4096
    segments: int = 256
    loss: int = 4096


@dataclass
class _Item:
    """What is left of a document: ids[at:], of which those from ``prompt`` on bear loss."""

    key: int
    ids: np.ndarray
    at: int
    prompt: int

    def loss(self, length: int) -> int:
        return max(0, self.at + length - max(self.at, self.prompt))

    def most(self, tokens: int, loss: int) -> int:
        """The longest next piece within these limits."""
        free = max(0, self.prompt - self.at)
        return min(len(self.ids) - self.at, tokens, free + loss)


class Packer:
    """Fills one sequence after the other from the items it is given."""

    def __init__(self, limits: Limits, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.items: list[_Item] = []
        self.rows: list[tuple] = []

    def _put(self, item: _Item, length: int, offset: int) -> None:
        piece = item.ids[item.at : item.at + length].astype("<u4").tobytes()
        self.rows.append((item.key, item.at, length, zlib.crc32(piece), len(item.ids), item.loss(length), self.sequence, offset))
        item.at += length

    def pack(self, last: bool) -> None:
        """Fill sequences while the items can fill one; with ``last``, place everything."""
        items, full = self.items, self.limits
        needs = np.array([(len(i.ids) - i.at, 1, i.loss(len(i.ids) - i.at)) for i in items], float).reshape(-1, 3)
        capacity = np.array([full.tokens, full.segments, full.loss], float)
        scaled, open_ = needs / capacity, np.ones(len(items), bool)
        total = needs[:, 0].sum()
        while total and (last or total >= full.tokens * 2):
            # The last tokens: the largest power of two that they fill.
            room = full.tokens if total >= full.tokens else 1 << (int(total).bit_length() - 1)
            left, offset = np.array([room, full.segments, full.loss], float), 0
            while left.min() > 0 and total:
                fits = open_ & (needs <= left).all(axis=1)
                if fits.any():
                    pick = int(np.argmax(np.where(fits, scaled @ (left / capacity), -1)))
                    length = int(needs[pick, 0])
                else:
                    pick = int(np.argmax(np.where(open_, needs[:, 0], -1)))
                    length = items[pick].most(int(left[0]), int(left[2]))
                    if not length:
                        break
                loss = items[pick].loss(length)
                self._put(items[pick], length, offset)
                left -= (length, 1, loss)
                needs[pick, 0] -= length
                needs[pick, 2] -= loss
                scaled[pick] = needs[pick] / capacity
                open_[pick] = needs[pick, 0] > 0
                offset, total = offset + length, total - length
            self.sequence += 1
        self.items = [item for item, more in zip(items, open_) if more]

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * 8
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [f.split()[0] for f in PIECES.split(", ")])


def pack_texts(documents: DataFrame, limits: Limits, tokenizer: str, end: int, key: str = "doc_id", text: str = "text", prompt: str | None = None) -> DataFrame:
    """Pack every document: its ``prompt`` (no loss), its text and the closing id ``end``.

    Returns one row per piece: doc_id, start in the document, length, ids_crc32,
    doc_tokens, n_loss, sequence_id and the offset in that sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        for batch in blocks(batches, "text"):
            ids, ends = encode.encode(batch.column("text"), end)
            asked = encode.encode(batch.column("prompt"), end) if prompt else None
            for i, doc in enumerate(batch.column("key").to_pylist()):
                own, before = ids[ends[i] : ends[i + 1]], np.zeros(0, np.uint32)
                if asked:
                    before = asked[0][asked[1][i] : asked[1][i + 1] - 1]
                    own = np.concatenate([before, own])
                packer.items.append(_Item(doc, own, 0, len(before)))
            packer.pack(last=False)
            yield packer.batch()
        packer.pack(last=True)
        yield packer.batch()

    columns = [F.col(key).cast("long").alias("key"), F.col(text).alias("text")]
    if prompt:
        columns.append(F.col(prompt).alias("prompt"))
    return documents.select(*columns).mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document, closed by id 2, into sequences of at most 4096 tokens."""
    return pack_texts(corpus_table(spark, source, "documents"), Limits(), tokenizer or tokenizer_path(), end=2)
