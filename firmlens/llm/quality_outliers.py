"""Quality rules for documents: plain limits, then robust multivariate outliers.

Every document gets counts of words, symbols, repeated lines and repeated word
windows. Documents inside the plain limits become vectors of transformed rates.
For each language, and for each source within it, the minimum-covariance-determinant
estimate of centre and scatter is found by concentration steps from two starts:
estimate from the subset that lies closest, measure again, repeat, and keep the start
that ends with the smaller determinant. A source is judged by a mean of both, in which
its own estimate weighs the more, the more documents it has. A document goes when its
Mahalanobis distance from that mean is beyond the cut.

Everything is DataFrame expressions. Group estimates are joined back by group and
all group figures are aggregated map-side, so a source with most of the rows is no
burden.

Defined results for odd rows: a null or empty text has zero counts and fails the
limits; a null language or source is a group like any other; repeated rows count
as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table, written

_SPACE = "[\\x20\\x09-\\x0D]+"
_SPACE_CHARACTERS = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Cut:
    """``core``: share of a group that estimates rest on; ``distance``: largest squared distance kept;
    ``prior``: documents with which a source's own estimate weighs as much as its language's."""

    core: float = 0.75
    distance: float = 60.0
    prior: int = 30
    steps: int = 3


#: Rates of the vector and the least spread each is given, so that a group in which a rate hardly varies does not reject small departures.
_RATES = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.10),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("n_words")), 0.06),
    "lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.05),
    "repeats": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.15),
}
_P = len(_RATES)
_PAIRS = [(i, j) for i in range(_P) for j in range(i + 1)]
_SCATTER = [f"s_{i}_{j}" for i, j in _PAIRS]
#: Parts into which a group's vectors are dealt.
_SALTS = 64


def text_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words instead of the text."""
    kept = [c for c in documents.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(_SPACE_CHARACTERS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(_SPACE_CHARACTERS)) != "")
    rows = documents.select(
        *kept,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE)).alias("_words"),
        (F.length(whole) - F.regexp_count(whole, F.lit("[\\x20\\x09-\\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(whole, F.lit(f"[{_SYMBOLS}]")).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    # Three-word windows as longs: a hash above, the window's place in the low bits. Sorted, equal windows stand together.
    n = F.size("_words")
    rows = rows.withColumn("_place", F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n))) - 1)
    place = F.col("_place")

    def window(i: Column) -> Column:
        code = F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
        return F.coalesce(code.bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("long")), F.lit(0).cast("long"))

    none = F.array().cast("array<bigint>")
    rows = rows.select(
        *kept,
        n.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        "_place",
        F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window))).otherwise(none).alias("_windows"),
    )

    def same(x: Column, other: Column) -> Column:
        return F.coalesce(x.bitwiseOR(place) == other.bitwiseOR(place), F.lit(False))

    repeated = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i - 1)) | same(x, F.get("_windows", i + 1)))
    rows = rows.withColumn("_at", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(place))))
    covered = F.aggregate(
        "_at",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, x: F.struct((x + 3).alias("end"), (a["n"] + x + 3 - F.greatest(x, a["end"])).alias("n")),
        lambda a: a["n"],
    )
    return rows.withColumn("n_repeat_words", covered).drop("_place", "_windows", "_at")


def _inverse_root(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``rows`` with the inverse of the Cholesky factor of the scatter s_i_j in columns w_i_j, and log_det."""
    for i in range(_P):
        for j in range(i + 1):
            rest = F.col(f"s_{i}_{j}")
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            rows = rows.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in range(_P):
        for i in range(j, _P):
            total = F.lit(1.0 if i == j else 0.0)
            for k in range(j, i):
                total = total - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            rows = rows.withColumn(f"w_{i}_{j}", total / F.col(f"l_{i}_{i}"))
    log_det = sum((F.log(F.col(f"l_{i}_{i}")) for i in range(1, _P)), F.log(F.col("l_0_0")))
    roots = [f"w_{i}_{j}" for i, j in _PAIRS]
    return rows.select(*keep, *[f"m_{i}" for i in range(_P)], *roots, log_det.alias("log_det"))


def _distance() -> Column:
    """Squared Mahalanobis distance of x_i from a group's estimate."""
    gaps = [F.col(f"x_{i}") - F.col(f"m_{i}") for i in range(_P)]
    turned = [sum((F.col(f"w_{i}_{j}") * gaps[j] for j in range(1, i + 1)), F.col(f"w_{i}_0") * gaps[0]) for i in range(_P)]
    return sum((t * t for t in turned[1:]), turned[0] * turned[0])


def _spread(groups: DataFrame) -> DataFrame:
    """One row per group and salt: joined on both, a group's vectors stay dealt over many tasks."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))


def _estimates(vectors: DataFrame, cut: Cut) -> DataFrame:
    """Per group: centre m_i and scatter s_i_j of the closest ``core`` of its vectors."""
    floors = [floor for _, floor in _RATES.values()]
    middle = vectors.groupBy("group").agg(*[F.percentile_approx(f"x_{i}", 0.5).alias(f"m_{i}") for i in range(_P)])
    scaled = [F.abs(F.col(f"x_{i}") - F.col(f"m_{i}")) / F.lit(floors[i]) for i in range(_P)]
    starts = F.array(
        F.struct(F.lit(0).alias("start"), sum(scaled[1:], scaled[0]).alias("d")),
        F.struct(F.lit(1).alias("start"), F.greatest(*scaled).alias("d")),
    )
    placed = vectors.join(_spread(middle), ["group", "salt"]).select("group", "salt", *[f"x_{i}" for i in range(_P)], F.explode(starts).alias("s")).select("*", "s.*").drop("s")
    for _ in range(cut.steps):
        limit = placed.groupBy("group", "start").agg(F.percentile_approx("d", cut.core).alias("limit"))
        core = placed.join(_spread(limit), ["group", "start", "salt"]).where("d <= limit")
        sums = core.groupBy("group", "start").agg(
            *[F.avg(f"x_{i}").alias(f"m_{i}") for i in range(_P)],
            *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i, j in _PAIRS],
        )
        # The closest part of a normal sample is less spread than the whole; 1.9 makes up for the core of three quarters.
        sums = sums.withColumns({f"s_{i}_{j}": F.col(f"c_{i}_{j}") * 1.9 + (floors[i] ** 2 if i == j else 0.0) for i, j in _PAIRS})
        found = written(_inverse_root(sums, ["group", "start", *_SCATTER]), "scatter")
        starts = F.explode(F.array(F.lit(0), F.lit(1))).alias("start")
        placed = vectors.select("group", "salt", *[f"x_{i}" for i in range(_P)], starts).join(_spread(found), ["group", "start", "salt"]).withColumn("d", _distance())
        placed = placed.select("group", "salt", "start", "d", *[f"x_{i}" for i in range(_P)])
    best = found.groupBy("group").agg(F.min_by(F.struct(*[c for c in found.columns if c != "group"]), F.struct("log_det", "start")).alias("b"))
    return written(best.select("group", *[f"b.m_{i}" for i in range(_P)], *[f"b.{c}" for c in _SCATTER]), "estimates")


def _blended(sources: DataFrame, estimates: DataFrame, prior: int) -> DataFrame:
    """Per source (own, whole: its group and its language's; n): the weighed mean of both estimates, as ``group``."""
    columns = [*[f"m_{i}" for i in range(_P)], *_SCATTER]
    own = estimates.select(F.col("group").alias("own"), F.struct(*columns).alias("o"))
    whole = estimates.select(F.col("group").alias("whole"), F.struct(*columns).alias("l"))
    weight = F.col("n") / (F.col("n") + prior)
    means = [(weight * F.col(f"o.{c}") + (1 - weight) * F.col(f"l.{c}")).alias(c) for c in columns]
    rows = sources.join(own, "own").join(whole, "whole").select(F.col("own").alias("group"), *means)
    return written(_inverse_root(written(rows, "blended"), ["group"]), "blended-roots").drop("log_det")


def judged(documents: DataFrame, cut: Cut = Cut(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, the statistics, base_failed, distance (null where base_failed) and kept."""
    rows = documents.select(F.col(key).alias("id"), F.col("lang").alias("lang"), F.col("source").alias("source"), F.col(text).alias("text"))
    stats = text_statistics(rows)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # A number for each row of the written table: rows with one id or none are told apart by it.
    stats = written(stats.withColumns({"base_failed": failed, "_row": F.monotonically_increasing_id()}), "statistics")

    own = F.to_json(F.struct("lang", "source", F.lit(True).alias("own")))
    whole = F.to_json(F.struct("lang", F.lit(False).alias("own")))
    salt = F.pmod(F.xxhash64("_row"), F.lit(_SALTS)).cast("int")
    rates = {f"x_{i}": F.when(~F.col("base_failed"), rate()) for i, (rate, _) in enumerate(_RATES.values())}
    rows = stats.withColumns({"own": own, "whole": whole, "salt": salt, **rates})
    good = rows.where(~F.col("base_failed"))
    vectors = written(good.select(F.explode(F.array("own", "whole")).alias("group"), "salt", *rates), "vectors")
    sources = good.groupBy("own", "whole").agg(F.count(F.lit(1)).alias("n"))
    groups = _spread(_blended(sources, _estimates(vectors, cut), cut.prior)).withColumnRenamed("group", "own")
    far = rows.join(groups, ["own", "salt"], "left").withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    return far.withColumn("kept", F.coalesce(F.col("distance") <= cut.distance, F.lit(False))).select(
        "id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance", "kept"
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Which documents to keep, with the counts behind the decision."""
    found = judged(corpus_table(spark, source, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
