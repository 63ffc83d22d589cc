"""A store of token ids with keyed access.

The store is a Parquet table of shards in ascending key order. A shard holds
the raw little-endian ids of some million tokens and an index: a minimal perfect
hash numbers the shard's distinct keys, and under each number stand the key's
fingerprint and the places of its rows. So the ids of one document are read by one look-up
and one slice, however large the shard. Ids take two bytes each where the
vocabulary allows it, else four.

Defined results for odd rows: a null or empty text holds the closing id alone;
a text longer than a shard has a shard of its own. All rows of a repeated key are
stored and found by it. Rows without a key have shards of their own, without an
index: they are listed, but no key finds them. Other columns are ignored; an empty table gives a store without shards.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from firmlens.llm.perfect_hash import PerfectHash, fingerprints
from firmlens.llm.tables import corpus_table, new_folder
from firmlens.llm.text_arrays import blocks
from firmlens.llm.tokens import encoder, tokenizer_path

#: Ids in a shard, unless one document alone has more.
SHARD_IDS = 4_000_000
_SCHEMA = (
    "shard long, first_key long, last_key long, n_ids long, width int, ids binary, limits binary, keys binary, "
    "levels binary, bits binary, fingerprints binary, starts binary, ends binary"
)


def _shard(number: int, keys: list[int | None], sizes: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    """One row of the store, from rows in the order of their keys; either all of them have a key or none."""
    key, first = np.unique(np.array([] if keys[0] is None else keys, np.int64), return_index=True)
    last = np.append(first[1:], len(keys))[: len(key)]
    index = PerfectHash.build(key)
    order = np.empty(len(key), np.int64)
    order[index.numbers(key)] = np.arange(len(key))
    payload = np.concatenate(ids)
    limits = np.append(0, np.cumsum(np.array(sizes, np.int64)))
    parts = [payload, limits, key, index.sizes, index.words, fingerprints(key)[order], first[order], last[order]]
    row = [[number], [keys[0]], [keys[-1]], [len(payload)], [payload.itemsize], *([p.tobytes()] for p in parts)]
    types = [pa.int64()] * 4 + [pa.int32()] + [pa.binary()] * 8
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types)], _names())


def _names() -> list[str]:
    return [field.split()[0] for field in _SCHEMA.split(", ")]


def write_store(documents: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, close it with the id ``end`` and write the store to ``path``."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        width = np.uint16 if encode.largest_id < 1 << 16 and end < 1 << 16 else np.uint32
        # Tasks hold ascending key ranges, so shards are numbered in the order of their keys.
        number = TaskContext.get().partitionId() << 32
        keys: list[int | None] = []
        sizes: list[int] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in blocks(batches, "text"):
            # Rows without a key come first.
            without = batch.column("key").null_count
            for part in (batch.slice(0, without), batch.slice(without)):
                if not part.num_rows:
                    continue
                new, limits = encode.encode(part.column("text"), end)
                if held and (held + len(new) > SHARD_IDS or keys[-1] is None and part.column("key")[0].is_valid):
                    yield _shard(number, keys, sizes, ids)
                    number, keys, sizes, ids, held = number + 1, [], [], [], 0
                keys += part.column("key").to_pylist()
                sizes += np.diff(limits).tolist()
                ids.append(new.astype(width))
                held += len(new)
        if keys:
            yield _shard(number, keys, sizes, ids)

    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(shards, _SCHEMA).write.option("compression", "zstd").parquet(path)


class Shard:
    """Keyed access to one shard's row."""

    def __init__(self, row: dict[str, bytes]) -> None:
        self.ids = np.frombuffer(row["ids"], np.uint16 if row["width"] == 2 else np.uint32)
        self.limits = np.frombuffer(row["limits"], np.int64)
        self.keys = np.frombuffer(row["keys"], np.int64)
        self._index = PerfectHash(np.frombuffer(row["levels"], np.int32), np.frombuffer(row["bits"], np.uint64))
        self._marks = np.frombuffer(row["fingerprints"], np.uint32)
        self._starts, self._ends = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["ends"], np.int64)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row of each key in the shard and the row after its last; -1 and -1 for a key it does not hold."""
        if not len(self.keys):
            return np.full(len(keys), -1), np.full(len(keys), -1)
        number = self._index.numbers(keys)
        known = number >= 0
        known[known] = self._marks[number[known]] == fingerprints(keys)[known]
        return np.where(known, self._starts[number], -1), np.where(known, self._ends[number], -1)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: key, start (ids of all documents before it), n_ids and the ids' crc32 as 32-bit integers."""
    shards = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row of two numbers for each shard of some million ids.
    offsets = shards.select("shard", "n_ids").select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                shard = Shard(row)
                first, last = shard.places(shard.keys)
                keys = pa.array(np.repeat(shard.keys, last - first)) if len(shard.keys) else pa.nulls(len(shard.limits) - 1, pa.int64())
                starts, ends = shard.limits[:-1], shard.limits[1:]
                if len(first):
                    rows = np.concatenate([np.arange(a, b) for a, b in zip(first.tolist(), last.tolist())])
                    starts, ends = starts[rows], ends[rows]
                sums = [zlib.crc32(shard.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + row["before"]), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    ["key", "start", "n_ids", "crc32"],
                )

    return shards.join(F.broadcast(offsets), "shard").mapInArrow(documents, "key long, start long, n_ids long, crc32 long")


def fetch(spark: SparkSession, path: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """The ids of all rows of the asked-for keys that the store holds: key, ids array<long>."""
    shards = spark.read.parquet(path)
    # Three numbers for each shard: its own, and where its key range begins and ends.
    ranges = np.array(sorted(map(tuple, shards.where("first_key is not null").select("shard", "first_key", "last_key").collect())), np.int64)
    if not len(ranges):
        return spark.createDataFrame([], "key long, ids array<long>")

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked = batch.column("key").to_numpy()
            # The rows of a repeated key can lie in several shards.
            first = np.searchsorted(ranges[:, 2], asked, "left")
            n = np.searchsorted(ranges[:, 1], asked, "right") - first
            at = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked, n)), pa.array(ranges[at, 0])], ["key", "shard"])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                shard, asked = Shard(row), np.array(row["asked"], np.int64)
                first, last = shard.places(asked)
                held = [(k, shard.ids[shard.limits[i] : shard.limits[i + 1]].tolist()) for k, a, b in zip(asked.tolist(), first.tolist(), last.tolist()) for i in range(a, b)]
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in held], pa.int64()), pa.array([v for _, v in held], pa.list_(pa.int64()))], ["key", "ids"])

    asked = keys.select(F.col(key).cast("long").alias("key")).where("key is not null").distinct().mapInArrow(placed, "key long, shard long")
    # A shard's key range holds as many distinct keys as the shard has documents, so the lists stay small.
    lists = asked.groupBy("shard").agg(F.collect_list("key").alias("asked"))
    return shards.join(lists, "shard").mapInArrow(found, "key long, ids array<long>")


def stored_token_ids(spark: SparkSession, source: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of every document to a token store and report each document's place and checksum from it.

    Every text is closed by id 1. Returns doc_id, start, n_tokens and ids_crc32.
    """
    path = new_folder(spark, "token-store")
    write_store(corpus_table(spark, source, "documents"), path, tokenizer or tokenizer_path(), end=1)
    found = read_store(spark, path)
    return found.select(F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), F.col("crc32").alias("ids_crc32"))
