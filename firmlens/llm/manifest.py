"""Merkle manifest of a document table: one root hash, and for every document the proof that it is part of it.

Documents are ordered by id inside their group (language). Every two neighbouring
hashes become the hash of both, a last single one the hash of itself, until one hash
is left for each group; the group hashes are combined in the same way into the root.

Hashes are kept in blocks of ``BLOCK`` aligned neighbours. A block holds each of its
levels as one string of hexadecimal digits, so parents are hashes of fixed-width
substrings and a sibling is the substring beside one's own. The top hashes of the
blocks are neighbours again and go through the same steps, so no task ever holds more
than one block, however large a group is.

Defined results for odd rows: a null value has its own mark, so it differs from empty
text; rows without an id come first in their group, equal rows stand beside each other
and each has its own proof; documents without a language form the first group. Other
columns are ignored unless they are carried along; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlens.session import WorkTables

#: What a document's own hash covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Neighbouring hashes kept in one string; a power of two.
BLOCK = 256
_LEVELS = BLOCK.bit_length() - 1
_HEX = 64


def row_hash(**changed: Column) -> Column:
    """The hash of a document: every field as its length in bytes and its value, or a dash if null."""

    def part(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*[part(name) for name in FIELDS]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a document's hash and its proof."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, _HEX)
        return F.sha2(F.when(step.startswith("<"), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(path, leaf, up)


def siblings(path: Column) -> Column:
    """The hashes in a proof behind each other, from the document up to the root."""
    return F.array_join(F.transform(path, lambda step: F.substring(step, 2, _HEX)), "")


def _numbered(rows: DataFrame, order: list[str], work: WorkTables, name: str) -> DataFrame:
    """``rows`` with their number ``at`` (from 0) inside their group and the group's size, in the given order."""
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order)
    tagged = work.write(spread.withColumn("_row", F.monotonically_increasing_id()), name)
    # Row tags rise from partition to partition, so counts per partition and group place every row.
    part = F.shiftright("_row", 33)
    counts = tagged.groupBy("group", part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.select(
        "group", "_part", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(Window.partitionBy("group")).alias("total")
    )
    placed = tagged.withColumn("_part", part).join(places, ["group", "_part"])
    return placed.withColumn("at", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _parents(level: Column) -> Column:
    pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / F.lit(2 * _HEX)).cast("int"))
    return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i * (2 * _HEX) + 1, F.lit(2 * _HEX)), 256)), "")


def _step(level: Column, at: Column) -> Column:
    """The sibling at number ``at`` ^ 1 of a level, marked by its side; empty if there is none."""
    left = at % 2 == 1
    sibling = F.substring(level, F.when(left, at - 1).otherwise(at + 1) * _HEX + 1, F.lit(_HEX))
    return F.when(left, F.concat(F.lit("<"), sibling)).when(sibling != "", F.concat(F.lit(">"), sibling)).otherwise(F.lit(""))


def _trees(nodes: DataFrame, carried: list[str], work: WorkTables, name: str) -> DataFrame:
    """``group``, the carried columns, ``path`` and ``top`` of every node (``group``, ``at``, ``total``, ``hash``).

    ``path`` leads from the node to ``top``, the one hash left for its group.
    """
    members = F.array_sort(F.collect_list(F.struct((F.col("at") % BLOCK).cast("int").alias("i"), "hash", *carried)))
    blocks = nodes.groupBy("group", F.floor(F.col("at") / BLOCK).alias("block")).agg(members.alias("members"), F.first("total").alias("total"))
    # A group of one block ends at a single hash; blocks of larger groups are all taken up equally far.
    depth = F.when(F.col("total") > BLOCK, F.lit(_LEVELS)).otherwise(F.ceil(F.log2("total")).cast("int"))
    first = F.array(F.array_join(F.col("members.hash"), ""))
    levels = F.when(depth == 0, first).otherwise(
        F.aggregate(F.sequence(F.lit(1), depth), first, lambda known, _: F.concat(known, F.array(_parents(F.element_at(known, -1)))))
    )
    blocks = work.write(blocks.withColumn("levels", levels), name)
    tops = blocks.select("group", F.col("block").alias("at"), F.ceil(F.col("total") / BLOCK).alias("total"), F.element_at("levels", -1).alias("hash"))
    above = tops.where("total > 1")
    ends = tops.where("total = 1").select("group", F.col("at").alias("block"), F.array().cast("array<string>").alias("above"), F.col("hash").alias("top"))
    if not above.isEmpty():
        higher = _trees(above.withColumn("block", F.col("at")), ["block"], work, f"{name}-up")
        ends = ends.unionByName(higher.select("group", "block", F.col("path").alias("above"), "top"))

    def path(member: Column) -> Column:
        below = F.slice("levels", 1, F.size("levels") - 1)
        return F.concat(F.transform(below, lambda level, k: _step(level, F.floor(member["i"] / F.pow(F.lit(2), k)).cast("int"))), F.col("above"))

    found = F.transform("members", lambda m: F.struct(*[m[c].alias(c) for c in ["hash", *carried]], path(m).alias("path")))
    return blocks.join(ends, ["group", "block"]).select("group", "top", F.inline(found))


def manifest(docs: DataFrame, carried: dict[str, Column] | None = None) -> DataFrame:
    """The proof of every document: doc_id, leaf, subroot, root, path and the ``carried`` expressions over its columns.

    ``path`` holds one entry for each level, empty where a hash had no neighbour.
    """
    carried = carried or {}
    work = WorkTables(docs.sparkSession, "manifest")
    # The mark before a language keeps null apart and first.
    group = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", group.alias("group"), row_hash().alias("hash"), *[column.alias(name) for name, column in carried.items()])
    placed = _numbered(work.write(leaves, "leaves"), ["doc_id", "hash"], work, "ordered")
    found = work.write(_trees(placed, ["doc_id", *carried], work, "blocks"), "documents")
    subroots = found.groupBy("group").agg(F.first("top").alias("hash")).select(F.lit("").alias("group"), F.col("group").alias("language"), "hash")
    roots = _trees(_numbered(subroots, ["language"], work, "languages"), ["language"], work, "roots")
    # As a table of known size it is broadcast while small, so a language with most documents needs no task of its own.
    upper = work.write(roots.select(F.col("language").alias("group"), F.col("path").alias("_above"), F.col("top").alias("root")), "subroots")
    return found.join(upper, "group").select(
        "doc_id", F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "_above").alias("path"), *carried
    )
