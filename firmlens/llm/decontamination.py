"""Finding passages of a benchmark in documents by winnowing.

Both sides are reduced to fingerprints: of the hashes of all runs of ``k`` words,
the smallest in every window of consecutive runs. Whatever stretch two texts
share that is as long as the shortest benchmark window gives both the same
fingerprint, so none is missed, while most runs are never shuffled. Documents that
share a fingerprint are read again; each hit fixes how document and item lie
against each other, and is extended over all words that agree there.

A *window* is ``window`` consecutive words of an item, or the whole item where it is
shorter. Words of a document inside any occurrence of a window are hit.

Everything is DataFrame expressions. Defined results for odd rows: a null or empty
text, and one without letters or digits, has no words and no hits; an item without
words never occurs; items with the same id count once, an item without an id marks
words but is not counted or listed; an empty benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table, written

_BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    """Words of a text: digits, letters and all characters beyond ASCII."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), _BETWEEN), lambda word: word != "")


def _runs(words: str, k: int) -> Column:
    """Hashes of all runs of ``k`` words."""
    last = F.size(words) - k
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def _fingerprints(runs: str, span: int) -> Column:
    """The smallest hash of every ``span`` consecutive ones."""
    last = F.size(runs) - span + 1
    lowest = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(runs, i, span)))
    return F.when(last >= 1, F.array_distinct(lowest)).otherwise(F.array().cast("array<bigint>"))


def _agreeing(same: Column, need: Column) -> Column:
    """Stretches [start, end) of at least ``need`` true values."""
    empty = F.array().cast("array<struct<start:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), F.lit(0).alias("run"), empty.alias("found"))

    def step(a: Column, equal: Column) -> Column:
        closed = F.when(~equal & (a["run"] >= need), F.concat(a["found"], F.array(F.struct((a["at"] - a["run"]).alias("start"), a["at"].alias("end")))))
        return F.struct((a["at"] + 1).alias("at"), F.when(equal, a["run"] + 1).otherwise(0).alias("run"), closed.otherwise(a["found"]).alias("found"))

    return F.aggregate(F.concat(same, F.array(F.lit(False))), state, step, lambda a: a["found"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id") -> DataFrame:
    """Per document: id, n_words, and hits, the stretches of hit words: array of (start, end, item)."""
    texts = documents.select(F.col(key).alias("id"), F.col("text").alias("text"))
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), _words(F.translate(F.col("text"), _CAPITALS, _CAPITALS.lower())).alias("item_words"))
    items = written(items.where(F.size("item_words") > 0).distinct().withColumn("number", F.xxhash64("item", "item_words")), "items")
    shortest = items.agg(F.min(F.size("item_words"))).first()[0] or window
    k = min(5, shortest)
    span = min(window, shortest) - k + 1

    # Words that agree in all but the case of A-Z also agree once each is lower-cased as a whole, which is quicker.
    # Some more words agree then; the places found are compared by A-Z only.
    plain = items.select(F.transform("item_words", F.lower).alias("words")).withColumn("runs", _runs("words", k))
    marks = plain.select(F.explode(_fingerprints("runs", span)).alias("mark")).distinct()
    counted = texts.select("id", F.transform(_words(F.col("text")), F.lower).alias("words")).select("id", F.size("words").cast("long").alias("n_words"), _runs("words", k).alias("runs"))
    marked = written(counted.select("id", "n_words", _fingerprints("runs", span).alias("marks")), "fingerprints")
    met = marked.select("id", F.explode("marks").alias("mark")).join(marks, "mark", "left_semi").select("id").distinct()

    near = texts.join(met, "id").select("id", _words(F.translate("text", _CAPITALS, _CAPITALS.lower())).alias("words"))
    near = written(near, "near-texts")
    places = items.withColumn("runs", _runs("item_words", k)).select("number", F.posexplode("runs").alias("item_at", "run"))
    found = near.withColumn("runs", _runs("words", k)).select("id", F.posexplode("runs").alias("at", "run")).join(places, "run")
    lays = found.select("id", "number", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    # The words of both where they lie on each other, cut out before anything else is joined.
    size = F.size("item_words")
    begin = F.greatest(F.col("shift"), F.lit(0))
    own = lays.join(items, "number").join(near, "id").select(
        "id", "item", begin.alias("begin"), F.least(F.lit(window), size).alias("need"),
        F.slice("words", begin + 1, F.least(size, size + F.col("shift"))).alias("mine"),
        F.slice("item_words", begin - F.col("shift") + 1, size).alias("theirs"),
    )
    same = F.zip_with("mine", "theirs", lambda a, b: F.coalesce(a == b, F.lit(False)))
    hits = own.select("id", "item", "begin", F.explode(_agreeing(same, F.col("need"))).alias("hit")).select(
        "id", F.struct((F.col("begin") + F.col("hit.start")).alias("start"), (F.col("begin") + F.col("hit.end")).alias("end"), "item").alias("hit")
    )
    return marked.select("id", "n_words").join(hits.groupBy("id").agg(F.collect_set("hit").alias("hits")), "id", "left")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, key: str = "doc_id") -> DataFrame:
    """Per document: id, n_words, n_hit, items (sorted ids) and contaminated: at least one word in 20 is hit."""
    found = benchmark_hits(documents, benchmark, window, key)
    covered = F.aggregate(
        F.array_sort("hits"),
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"), (a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"]), F.lit(0))).alias("n")),
        lambda a: a["n"],
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("hits", lambda x: x["item"]), lambda x: x.isNotNull())))
    counted = found.select("id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"), F.coalesce(items, F.array().cast("array<string>")).alias("items"))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """How much of each document is text of the benchmark, and of which items."""
    found = contamination(corpus_table(spark, source, "documents"), corpus_table(spark, source, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
    )
