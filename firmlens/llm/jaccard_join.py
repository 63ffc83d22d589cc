"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Sets of nearly the same size are compared only within *tiles*. Sizes are cut
into bands, and each set enters the tiles of its rarest elements in its band: so
many that two sets above the threshold have a fiftieth of their size in common. How
common an element is comes from counts over the whole corpus in a table of fixed
size, so passages that many documents share seldom open a tile. In a tile, hashed
bitmap signatures bound the overlap of two sets from above by bit counts; only pairs
that pass are intersected exactly, as sorted arrays.

A large tile is never compared pair by pair: every set is first compared with
one smallest member of its tiles, its head, and only sets which that leaves in
different components are compared with each other, once for each head they both
meet. The components are those of all links.

Defined results for odd rows: a text without words, an empty text and a null
have an empty set and are linked with nothing; a text with fewer words than
``n`` has one element, its whole sequence. Rows with equal sets form one class
and are compared once. Other columns are ignored; an empty table gives an
empty result. Sets and classes are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import connected_components, corpus_table
from firmlens.llm.text_arrays import LOWER, blocks, mix, span_hashes, texts_of, words_of
from firmlens.session import WorkTables

_BITMAP_LONGS = 16
#: Cells of the table of n-gram counts, and the parts in which tasks send it, both as powers of two.
_COUNT_BITS = 20
_PART_BITS = 6
_SPREAD = np.array([0xA24BAED4963EE407, 0x9FB21C651E98DF25, 0xD6E8FEB86659FD93], np.uint64)


@dataclass(frozen=True)
class Threshold:
    """Sets link when ``whole`` * intersection >= ``part`` * union, over ``n`` consecutive words."""

    n: int
    part: int
    whole: int

    def band(self, size: int) -> tuple[int, int]:
        """Band number of a set size and the band's largest size; linked sets lie in one band or in neighbouring ones."""
        number, top = 0, 1
        while top < size:
            number, top = number + 1, max(top + 1, top * self.whole // self.part, top * 3 // 2)
        return number, top

    def linked(self, common: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` with (at most) ``common`` shared elements link."""
        return (self.whole + self.part) * common >= self.part * (a + b)


def _grams(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of all runs of ``n`` words of a block, and each text's first word."""
    texts = texts_of(column)
    starts, ends, first = words_of(texts)
    words = span_hashes(texts.hash_sums(LOWER), starts, ends)
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        grams = mix(grams * _SPREAD[0] + words[i : i + len(grams)] + _SPREAD[1])
    return words, grams, first


def ngram_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's ``n``-grams of lower-cased words."""
    with np.errstate(over="ignore"):
        words, grams, first = _grams(column, n)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a : b - n + 1])
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for i in range(a, b):
                    whole = mix(whole * _SPREAD[0] + words[i : i + 1] + _SPREAD[1])
                yield mix(whole + _SPREAD[2] * np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def commonness(documents: DataFrame, rule: Threshold) -> np.ndarray:
    """Order of magnitude of the n-gram counts of the column text, by the hash's first bits."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _COUNT_BITS, np.int64)
        with np.errstate(over="ignore"):
            for batch in blocks(batches, "text"):
                grams = _grams(batch.column("text"), rule.n)[1]
                total += np.bincount((grams >> np.uint64(64 - _COUNT_BITS)).astype(np.int64), minlength=len(total))
        parts = [compress(part.tobytes(), 1) for part in np.split(total, 1 << _PART_BITS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "counts"])

    def added(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(1 << _COUNT_BITS - _PART_BITS, np.int64), 0
        for batch in group:
            part = batch.column("part")[0].as_py()
            for counts in batch.column("counts"):
                total += np.frombuffer(decompress(counts.as_py()), np.int64)
        magnitude = (np.log2(np.maximum(total, 1)) * 2).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([magnitude.tobytes()], pa.binary())], ["part", "counts"])

    parts = documents.mapInArrow(counted, "part long, counts binary").groupBy("part").applyInArrow(added, "part long, counts binary")
    # One byte for each cell of the fixed table.
    found = {row.part: np.frombuffer(row.counts, np.uint8) for row in parts.collect()}
    return np.concatenate([found[part] for part in sorted(found)]) if found else np.zeros(1 << _COUNT_BITS, np.uint8)


def _in_common(size):
    """Tiles that linked sets of at least this size share; more than one, so that large texts with one passage in common stay apart."""
    return 1 + size // 50


def _tiles(grams: np.ndarray, rule: Threshold, common: np.ndarray) -> np.ndarray:
    """The tiles of a set: its rarest elements in its own band, and in the next where a partner may be larger."""
    size = len(grams)
    least = -(-size * rule.part // rule.whole)
    if least == size and size * rule.whole // rule.part == size:
        return np.zeros(0, np.uint64)  # so small that only equal sets link
    rarity = common[(grams >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(57) | grams >> np.uint64(7)
    count = min(size, size - least + _in_common(size))
    rarest = grams[np.argpartition(rarity, count - 1)[:count]]
    number, top = rule.band(size)
    tiles = [mix(rarest + np.uint64(number + 1) * _SPREAD[2])]
    if size * rule.whole // rule.part > top:
        tiles.append(mix(rarest + np.uint64(number + 2) * _SPREAD[2]))
    return np.concatenate(tiles)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    bits = np.zeros(64 * _BITMAP_LONGS, np.uint8)
    bits[(grams % np.uint64(len(bits))).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.int64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    limits = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=limits[1:])
    values = np.concatenate(arrays).view(np.int64) if arrays else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(limits), pa.array(values))


def _class(grams: np.ndarray) -> int:
    """The hash of a whole set; 0 for an empty one."""
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams)))[0]) - (1 << 63) if len(grams) else 0


def signatures(rows: DataFrame, rule: Threshold) -> DataFrame:
    """Per row of id and text: id, size of its set, class (the set's hash), bitmap and tiles."""
    common = commonness(rows.select("text"), rule)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in blocks(batches, "text"):
                sets = [(len(grams), _class(grams), _bitmap(grams), _tiles(grams, rule, common) if len(grams) else grams) for grams in ngram_sets(batch.column("text"), rule.n)]
                sizes, classes, maps, tiles = zip(*sets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), _lists(list(maps)), _lists(list(tiles))],
                    ["id", "size", "class", "bitmap", "tiles"],
                )

    return rows.mapInArrow(signed, "id long, size long, class long, bitmap array<long>, tiles array<long>")


def shared_tiles(signed: DataFrame) -> DataFrame:
    """Tiles in which different sets meet: tile, class and head, the tile's smallest class.

    Tiles outnumber everything else here, so they are shuffled once. Equal sets of a
    batch send theirs once.
    """

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes, first = np.unique(batch.column("class").to_numpy(), return_index=True)
            tiles = batch.column("tiles").take(pa.array(first))
            yield pa.RecordBatch.from_arrays([tiles.flatten(), pa.array(np.repeat(classes, np.diff(tiles.offsets.to_numpy())))], ["tile", "class"])

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted; of the tile reached so far only its head and the last class are held.
        at = head = last = None
        alone = True
        for batch in batches:
            tile, own = batch.column("tile").to_numpy(), batch.column("class").to_numpy()
            if not len(tile):
                continue
            fresh = np.append(at is None or tile[0] != at, tile[1:] != tile[:-1])
            kept = fresh | np.append(own[0] != last, own[1:] != own[:-1])
            tile, own, fresh = tile[kept], own[kept], fresh[kept]
            if not len(tile):
                continue
            begin = np.maximum.accumulate(np.where(fresh, np.arange(len(tile)), -1))
            heads = np.where(begin >= 0, own[begin], 0 if head is None else head)
            second = ~fresh & np.append(alone, fresh[:-1])
            columns = [np.concatenate([x[~fresh], y[second]]) for x, y in ((tile, tile), (own, heads), (heads, heads))]
            at, head, last, alone = tile[-1], heads[-1], own[-1], bool(fresh[-1])
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["tile", "class", "head"])

    spread = signed.select("class", "tiles").mapInArrow(tiled, "tile long, class long").repartition("tile").sortWithinPartitions("tile", "class")
    return spread.mapInArrow(met, "tile long, class long, head long")


def _sets(documents: DataFrame, rule: Threshold) -> DataFrame:
    """The sets of texts (class, head, text) as sorted arrays."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            grams = _lists(list(ngram_sets(batch.column("text"), rule.n)))
            yield pa.RecordBatch.from_arrays([batch.column("class"), batch.column("head"), grams], ["class", "head", "grams"])

    return documents.select("class", "head", "text").mapInArrow(gathered, "class long, head long, grams array<long>")


def _intersected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b, grams_a, grams_b) with their sizes and the exact size of the intersection of their sorted arrays."""
    for batch in batches:
        sides = []
        for name in ("grams_a", "grams_b"):
            column = batch.column(name)
            sides.append((column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).view(np.uint64)))
        (at_a, all_a), (at_b, all_b) = sides
        common = np.zeros(batch.num_rows, np.int64)
        for i in range(batch.num_rows):
            a, b = all_a[at_a[i] : at_a[i + 1]], all_b[at_b[i] : at_b[i + 1]]
            place = np.searchsorted(a, b)
            common[i] = np.count_nonzero(a[np.minimum(place, len(a) - 1)] == b)
        columns = [batch.column("a"), batch.column("b"), *(pa.array(x.astype(np.int64)) for x in (np.diff(at_a), np.diff(at_b), common))]
        yield pa.RecordBatch.from_arrays(columns, ["a", "b", "size_a", "size_b", "common"])


def _exact(pairs: DataFrame, rule: Threshold) -> DataFrame:
    common = pairs.select("a", "b", "grams_a", "grams_b").mapInArrow(_intersected, "a long, b long, size_a long, size_b long, common long")
    return common.where(rule.linked(F.col("common"), F.col("size_a"), F.col("size_b"))).select("a", "b")


@contextmanager
def _pairs_at_once(spark: SparkSession, rows: int = 256) -> Iterator[None]:
    """Within it, so many rows go to a Python worker at once: rows with two whole sets are large."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _may_link(rule: Threshold) -> Column:
    """Upper bound of the overlap: every bit that only one set has stands for an element the other lacks."""

    def alone(x: str, y: str) -> Column:
        bits = [F.bit_count(F.col(f"bitmap_{x}")[i].bitwiseAND(F.bitwise_not(F.col(f"bitmap_{y}")[i]))) for i in range(_BITMAP_LONGS)]
        return sum(bits[1:], bits[0])

    most = F.least(F.col("size_a") - alone("a", "b"), F.col("size_b") - alone("b", "a"))
    return rule.linked(most, F.col("size_a"), F.col("size_b"))


def met_at_heads(members: DataFrame, maps: DataFrame, rule: Threshold) -> DataFrame:
    """Pairs of sets in different components that may link, once for each head that both meet.

    ``members`` tells in how many tiles a set (class, root) meets a head, ``maps`` has the
    sets' sizes and bitmaps. Sets that meet in a tile both meet its head there, so texts
    with hundreds of tiles in common are still compared once. Columns: a, b, tiles (the
    most that they can share there) and size (the smaller one).
    """
    # A set with fewer tiles than it has in common with any partner has none.
    least = 1 + F.floor(F.col("size") * rule.part / rule.whole / 50)
    able = members.groupBy("class").agg(F.sum("tiles").alias("all")).join(maps, "class").where(F.col("all") >= least).drop("all")
    known = members.join(able, "class")

    def side(letter: str) -> DataFrame:
        return known.select("head", F.col("class").alias(letter), *[F.col(c).alias(f"{c}_{letter}") for c in ("root", "tiles", "size", "bitmap")])

    pairs = side("a").join(side("b"), "head").where((F.col("root_a") < F.col("root_b")) & _may_link(rule))
    return pairs.select("a", "b", F.least("tiles_a", "tiles_b").alias("tiles"), F.least("size_a", "size_b").alias("size"))


def near_duplicates(documents: DataFrame, rule: Threshold, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, size (of its n-gram set), component (smallest id reachable by links)."""
    work = WorkTables(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    tiled = work.write(signatures(texts, rule), "tiled")
    signed = work.write(tiled.drop("tiles"), "signatures")
    classes = work.write(signed.where("size > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("size").alias("size")), "classes")
    shared = work.write(shared_tiles(tiled), "tiles")
    work.remove("tiled")
    maps = signed.join(classes.select("id"), "id", "left_semi").select("class", "size", "bitmap")

    def side(letter: str) -> DataFrame:
        return maps.select(F.col("class").alias(letter), F.col("size").alias(f"size_{letter}"), F.col("bitmap").alias(f"bitmap_{letter}"))

    def bounded(pairs: DataFrame) -> DataFrame:
        return pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link(rule)).select("a", "b", "size_a", "size_b")

    # Every set is first compared with the head it meets most often; its array travels once, to that head.
    often = shared.groupBy("class", "head").count().groupBy("class").agg(F.max_by("head", F.struct("count", "head")).alias("b"))
    likely = bounded(often.where("class != b").select(F.col("class").alias("a"), "b")).select(F.col("a").alias("class"), F.col("b").alias("head"))
    likely = work.write(likely, "likely")

    def sets_of(named: DataFrame, name: str) -> DataFrame:
        """The sets of the classes in ``named`` (class, head), read from one text of each."""
        wanted = work.write(named.join(classes, "class"), f"{name}-ids")
        # While few ids are asked for they are broadcast, and no other text is shuffled.
        asked = texts.join(wanted.select("id"), "id", "left_semi")
        return work.write(_sets(asked.join(wanted.hint("shuffle_hash"), "id"), rule), name)

    # Only sets that pass the bound in some pair are read.
    met = likely.select("class").union(likely.select("head")).distinct().join(likely, "class", "left")
    sets = sets_of(met, "sets")

    def side_set(letter: str, sets: DataFrame) -> DataFrame:
        return sets.select(F.col("class").alias(letter), F.col("grams").alias(f"grams_{letter}"))

    heads = side_set("b", sets).join(likely.select(F.col("head").alias("b")).distinct(), "b", "left_semi")
    to_heads = sets.where("head is not null").select(F.col("class").alias("a"), F.col("head").alias("b"), F.col("grams").alias("grams_a"))
    with _pairs_at_once(documents.sparkSession):
        links = work.write(_exact(to_heads.join(heads, "b"), rule), "head-links")
    work.remove("sets")
    part = connected_components(links)

    # What is still apart within a tile is compared across components.
    placed = shared.join(part.withColumnRenamed("node", "class"), "class", "left").select(
        "tile", "class", "head", F.coalesce("root", "class").alias("root")
    )
    mixed = placed.groupBy("tile").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    members = placed.join(mixed.select("tile"), "tile").groupBy("head", "class", "root").agg(F.count(F.lit(1)).alias("tiles"))
    members = work.write(members, "members")
    work.remove("tiles")
    across = met_at_heads(members, maps, rule).groupBy("a", "b").agg(F.sum("tiles").alias("met"), F.first("size").alias("size"))
    across = work.write(across.where(F.col("met") >= 1 + F.floor(F.col("size") / 50)).select("a", "b"), "pairs")
    work.remove("members")
    apart = across.select(F.col("a").alias("class")).union(across.select("b")).distinct().withColumn("head", F.lit(None).cast("long"))
    sets = sets_of(apart, "other-sets")
    with _pairs_at_once(documents.sparkSession):
        more = work.write(links.union(_exact(across.join(side_set("a", sets), "a").join(side_set("b", sets), "b"), rule)), "links")
    work.remove("other-sets")

    part = connected_components(more).withColumnRenamed("node", "class")
    named = classes.join(part, "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = named.groupBy("root").agg(F.min("id").alias("component"))
    component = named.join(smallest, "root").select("class", "component")
    return (
        signed.select("id", "size", F.when(F.col("size") > 0, F.col("class")).alias("class"))
        .join(component, "class", "left")
        .select("id", "size", F.coalesce("component", "id").alias("component"))
    )


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a Jaccard similarity of 0.9 or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to.
    """
    found = near_duplicates(corpus_table(spark, source, "documents"), Threshold(n=3, part=90, whole=100))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))
