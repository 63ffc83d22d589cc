"""Personal data in texts: fixed patterns, and spans found by weak supervision.

E-mail addresses, IP addresses, payment cards and phone numbers of the usual form
are found by patterns. Other candidates (numbers without a country code, spelled-out
addresses) are put to several labelers that vote for, against or not at all: shape
patterns, gazetteers of prefixes and endings, and cue words before the span.
Expectation-maximisation over all votes estimates how reliable each labeler is, and
so how probable each candidate. A naive Bayes classifier of the spans' own features
is trained on these probabilities and decides which candidates are added.

Everything is DataFrame expressions; votes and features are aggregated to one row per
combination before anything iterates. Positions are code points, ends exclusive.
Defined results for odd rows: a null or empty text has no spans; repeated rows count
as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.tables import corpus_table, written

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
# Possessive and anchored forms: they match what the plain patterns match, in linear time on long runs.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$"
_LOOSE_NUMBER = r"(?<![0-9A-Za-z.,])[+(]?[0-9][0-9().\x20/-]{6,24}[0-9](?![0-9A-Za-z])"
_LOOSE_EMAIL = r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\[at\]|\(at\)|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}\x20?(?:\.|\[dot\]|\(dot\)|\x20dot\x20)\x20?[A-Za-z]{2,12}"
_CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(ip|host|server|address|login|client)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|whatsapp|telefon|rufen|appelez|llame)\b",
}
_COUNTER_CUES = r"(?i)\b(isbn|issn|version|invoice|order|total|page|section|rfc|year|id|no|nr|population|between)\b"
_ENDINGS = r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|it|uk|eu|ch|at)$"
_LABELERS = ("shape", "regular", "gazetteer", "context")
_FEATURES = ("f_digits", "f_marks", "f_first", "f_cue")
#: A candidate is added when the classifier gives it at least this probability.
ACCEPTED = 0.9


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    turned = F.reverse(digits)

    def worth(i: Column) -> Column:
        digit = F.substring(turned, i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda a, i: a + worth(i)) % 10 == 0


def _valid(kind: str, text: Column) -> Column:
    digits = _digits(text)
    if kind == "ip":
        return text.rlike(_IP)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: str, pattern: str) -> Column:
    """All matches as array of (start, end, text, before), before being the 30 characters in front."""
    kind = "array<struct<start:int,end:int,text:string,before:string>>"
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # Gaps and matches take turns, so their lengths add up to positions.
    turns = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("text")))

    def step(a: Column, turn: Column) -> Column:
        start = a["at"] + F.length(turn["gap"])
        end = start + F.length(turn["text"])
        span = F.struct(start.alias("start"), end.alias("end"), turn["text"].alias("text"), F.right(turn["gap"], F.lit(30)).alias("before"))
        return F.struct(end.alias("at"), F.concat(a["found"], F.array(span)).alias("found"))

    walked = F.aggregate(turns, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("found")), step, lambda a: a["found"])
    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0, walked).otherwise(F.array().cast(kind))


def pattern_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, base (spans of the fixed patterns) and candidates (array of kind and match)."""
    rows = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    base = []
    for rank, kind in enumerate(KINDS):
        valid = F.filter(_matches("text", _PATTERNS[kind]), lambda m: _valid(kind, m["text"]))
        base.append(F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))))

    def number_kind(m: Column) -> Column:
        n = F.length(_digits(m["text"]))
        return F.when(m["text"].rlike(r"^[0-9]+(\.[0-9]+){3}$"), "ip").when(n.between(14, 19) & ~m["text"].startswith("+"), "card").otherwise("phone")

    numbers = F.transform(_matches("text", _LOOSE_NUMBER), lambda m: F.struct(number_kind(m).alias("kind"), m.alias("span")))
    spelled = F.col("text").rlike(r"@|[\[(]at[\])]|\x20at\x20.{1,66}\x20dot\x20")
    mails = F.when(spelled, F.transform(_matches("text", _LOOSE_EMAIL), lambda m: F.struct(F.lit("email").alias("kind"), m.alias("span"))))
    candidates = F.concat(numbers, F.coalesce(mails, F.array().cast("array<struct<kind:string,span:struct<start:int,end:int,text:string,before:string>>>")))
    return rows.select("id", F.array_sort(F.concat(*base)).alias("base"), candidates.alias("candidates"))


def _voted(candidates: DataFrame) -> DataFrame:
    """Candidates (id, kind, span) with the labelers' votes (1, 0, -1) and the span's features."""
    text, before, kind = F.col("span.text"), F.col("span.before"), F.col("kind")
    n = F.length(_digits(text))
    of_kind = lambda make: F.coalesce(*[F.when(kind == k, make(k)) for k in KINDS])
    shape = of_kind(lambda k: text.rlike(f"^(?:{_PATTERNS[k]})$") & _valid(k, text)).cast("int")
    dated = text.rlike(r"^\(?(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}|[0-9]{4}\s?-\s?[0-9]{4})")
    grouped = text.rlike(r"^[+(]*[0-9]{1,4}(?:[\x20().-]{1,2}[0-9]{2,4}){2,5}$") | (kind == "email")
    regular = F.when(dated | (n < 8) & (kind != "email"), -1).when(grouped, 1).otherwise(0)
    known = of_kind(lambda k: {
        "email": text.rlike(_ENDINGS), "ip": ~text.rlike(r"^0"), "card": _digits(text).rlike("^(4|5[1-5]|3[47]|6)"), "phone": text.rlike(r"^(\+[1-9]|\(?0[1-9]|\([2-9])"),
    }[k]).cast("int")
    context = F.when(of_kind(lambda k: before.rlike(_CUES[k])), 1).when(before.rlike(_COUNTER_CUES), -1).otherwise(0)
    return candidates.select(
        "id", "kind", "span", shape.alias("shape"), regular.alias("regular"), known.alias("gazetteer"), context.alias("context"),
        F.least(n, F.lit(20)).alias("f_digits"), F.least(F.length(F.regexp_replace(text, "[0-9A-Za-z]", "")), F.lit(6)).alias("f_marks"),
        F.translate(F.substring(text, 1, 1), "123456789", "0" * 9).alias("f_first"), context.alias("f_cue"),
    )


def reliabilities(votes: DataFrame, rounds: int = 8) -> tuple[float, dict[str, dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over vote patterns (the labelers' columns and n).

    Returns the share of real spans, and for each labeler and vote its chance for a real span and for another.
    """
    share = 0.5
    chances = {name: {1: (0.6, 0.2), 0: (0.3, 0.4), -1: (0.1, 0.4)} for name in _LABELERS}
    for _ in range(rounds):
        real = F.col("n") * _posterior(share, chances)
        sums = [F.sum("n"), F.sum(real)]
        sums += [F.sum(F.when(F.col(name) == vote, x).otherwise(0.0)) for name in _LABELERS for vote in (1, 0, -1) for x in (real, F.col("n") - real)]
        total, yes, *parts = votes.agg(*sums).first()
        if not total:
            break
        share = min(0.95, max(0.05, yes / total))
        pairs = iter(parts)
        for name in _LABELERS:
            found = {vote: ((next(pairs) + 1) / (yes + 3), (next(pairs) + 1) / (total - yes + 3)) for vote in (1, 0, -1)}
            # A vote for a span never speaks against it, nor the other way round.
            found[1] = (found[1][0], min(found[1]))
            found[-1] = (min(found[-1]), found[-1][1])
            chances[name] = found
    return share, chances


def _posterior(share: float, chances: dict[str, dict[int, tuple[float, float]]]) -> Column:
    yes, no = F.lit(share), F.lit(1 - share)
    for name, votes in chances.items():
        for side in (0, 1):
            chance = F.when(F.col(name) == 1, votes[1][side]).when(F.col(name) == 0, votes[0][side]).otherwise(votes[-1][side])
            yes, no = (yes * chance, no) if side == 0 else (yes, no * chance)
    return yes / (yes + no)


def classified(candidates: DataFrame) -> DataFrame:
    """Candidates (id, kind, span) with the probability that they are personal data."""
    voted = written(_voted(candidates), "votes")
    patterns = written(voted.groupBy("kind", *_LABELERS, *_FEATURES).agg(F.count(F.lit(1)).cast("double").alias("n")), "vote-patterns")
    labelled = patterns.withColumn("real", F.col("n") * _posterior(*reliabilities(patterns)))
    # Naive Bayes on the spans' own features, with the probabilities as labels.
    prior = labelled.groupBy("kind").agg((F.sum("real") + 1).alias("yes"), (F.sum(F.col("n") - F.col("real")) + 1).alias("no"))
    scored = patterns.select("kind", *_FEATURES).distinct().join(prior, "kind").withColumn("odds", F.log(F.col("yes") / F.col("no")))
    for name in _FEATURES:
        seen = labelled.groupBy("kind", name).agg(F.sum("real").alias("a"), F.sum(F.col("n") - F.col("real")).alias("b"))
        odds = F.log((F.col("a") + 0.5) / (F.col("yes") + 1)) - F.log((F.col("b") + 0.5) / (F.col("no") + 1))
        scored = scored.join(seen, ["kind", name]).withColumn("odds", F.col("odds") + odds).drop("a", "b")
    chance = scored.select("kind", *_FEATURES, (1 / (1 + F.exp(-F.col("odds")))).alias("chance"))
    return voted.join(written(chance, "span-classifier"), ["kind", *_FEATURES]).select("id", "kind", "span", "chance")


def personal_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, base and spans, both arrays of (start, rank, end, kind) in order of start.

    ``spans`` holds the base spans and the accepted candidates that overlap none of them.
    """
    found = written(pattern_spans(documents, key, text), "spans")
    candidates = found.select("id", F.explode("candidates").alias("c")).select("id", "c.kind", "c.span")
    taken = classified(candidates).where(F.col("chance") >= ACCEPTED)
    rank = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    added = taken.select("id", F.struct(F.col("span.start").alias("start"), rank.alias("rank"), F.col("span.end").alias("end"), "kind").alias("s"))
    added = added.groupBy("id").agg(F.collect_set("s").alias("more"))
    free = F.filter("more", lambda m: ~F.exists("base", lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return found.select("id", "base").join(added, "id", "left").select("id", "base", F.array_sort(F.concat("base", F.coalesce(free, F.slice("base", 1, 0)))).alias("spans"))


def masked(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with every span replaced by its kind in brackets; rows and columns stay as they are."""
    spans = personal_spans(documents, key, text).where(F.size("spans") > 0).select(F.col("id").alias("_id"), F.col("spans").alias("_spans"))
    rows = documents.join(spans, documents[key] == F.col("_id"), "left")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(a: Column, s: Column) -> Column:
        before = F.substring(F.col(text), a["at"] + 1, F.greatest(s["start"] - a["at"], F.lit(0)))
        mark = F.when(s["end"] > a["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(a["at"], s["end"]).alias("at"), F.concat(a["text"], before, mark).alias("text"))

    clean = F.aggregate("_spans", start, step, lambda a: F.concat(a["text"], F.substring(F.col(text), a["at"] + 1, F.length(text))))
    return rows.withColumn(text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(clean)).select(*documents.columns)


def _listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def document_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans as kind:start:end."""
    found = personal_spans(corpus_table(spark, source, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
