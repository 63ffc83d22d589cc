"""Data quality and reference data: keys, repairs, overlaps, duplicates, regions, identities."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmlens.functions.columns import trimmed_key, unit_interval
from firmlens.operators.common import dealt
from firmlens.session import ensure_checkpoint_dir
from firmlens.rules import LEAVER_EVENTS
from firmlens.schemas import FOREIGN_KEYS, PRIMARY_KEYS


def key_integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Null and repeated primary keys and dangling references, one row per violation.

    The primary key and each reference column are counted by value on their
    own, so every stored column is read once, alone, and reduced before its
    shuffle. The rows that matter (null or
    repeated keys, distinct reference values) of all tables are gathered in
    one frame of (table, column, value as text, rows) and checkpointed once.
    Orphans are a left-anti join of reference values against the parent's
    key values.
    """
    if not tables:
        raise ValueError("no tables to check")
    ensure_checkpoint_dir(next(iter(tables.values())).sparkSession)
    outgoing: dict[str, list[str]] = {}
    for child, column, parent, _ in FOREIGN_KEYS:
        if child in tables and parent in tables and column not in outgoing.setdefault(child, []):
            outgoing[child].append(column)
    parts = []
    for name, df in tables.items():
        pk = PRIMARY_KEYS[name]
        columns = [pk] + [c for c in outgoing.get(name, []) if c != pk]
        for column in columns:
            # Key values hardly repeat, so nothing is gained by counting them before the shuffle.
            values = dealt(df.select(column), column, table=df) if column == pk else df
            counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("Rows"))
            if column == pk and pk not in outgoing.get(name, []):
                # Key values matter only when null or repeated, unless the key is also a reference.
                counts = counts.where(F.col(pk).isNull() | (F.col("Rows") > 1))
            parts.append(
                counts.select(
                    F.lit(name).alias("TableName"), F.lit(column).alias("ColumnName"),
                    F.col(column).cast("string").alias("Value"), "Rows",
                )
            )
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    # The union has one partition per part and per shuffle partition. They are merged
    # once written: before, one task would count the values of many.
    found = found.checkpoint(eager=True).coalesce(found.sparkSession.sparkContext.defaultParallelism)

    def values_of(name: str, column: str) -> DataFrame:
        return found.where((F.col("TableName") == name) & (F.col("ColumnName") == column))

    violations = []
    for name in tables:
        pk = PRIMARY_KEYS[name]
        keys = values_of(name, pk)
        violations.append(keys.where(F.col("Value").isNull()).select(F.lit("null_key").alias("Kind"), "TableName", "ColumnName", "Value", "Rows"))
        violations.append(
            keys.where(F.col("Value").isNotNull() & (F.col("Rows") > 1)).select(F.lit("duplicate_key").alias("Kind"), "TableName", "ColumnName", "Value", "Rows")
        )
    for child, column, parent, parent_column in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        refs = values_of(child, column).where(F.col("Value").isNotNull())
        # An anti join never repeats rows, so the parent keys need no dedupe.
        keys = tables[parent].select(F.col(parent_column).cast("string").alias("_v")).where(F.col("_v").isNotNull())
        orphans = refs.join(keys, F.col("Value") == F.col("_v"), "left_anti")
        violations.append(orphans.select(F.lit("orphan").alias("Kind"), "TableName", "ColumnName", "Value", "Rows"))
    result = violations[0]
    for part in violations[1:]:
        result = result.unionByName(part)
    return result


def unit_key_repair(consultants: DataFrame, units: DataFrame, default_unit: int = 1) -> DataFrame:
    """Consultants with unknown or null units sent to the default unit."""
    # Unit IDs are unique in their table, so this lookup never repeats a consultant.
    known = units.select(F.col("BusinessUnitID").alias("_u"), F.lit(True).alias("_known"))
    rows = consultants.select("ConsultantID", F.col("BusinessUnitID").alias("OriginalUnitID")).join(
        known, F.col("OriginalUnitID") == F.col("_u"), "left"
    )
    matched = F.coalesce(F.col("_known"), F.lit(False))
    return rows.select(
        "ConsultantID", "OriginalUnitID",
        F.when(matched, F.col("OriginalUnitID")).otherwise(F.lit(default_unit).cast("bigint")).alias("BusinessUnitID"),
        (~matched).alias("Repaired"),
    )


def unmatched_units(repaired: DataFrame) -> DataFrame:
    """Distinct original unit IDs that had to be repaired (NULL included)."""
    return repaired.where("Repaired").select("OriginalUnitID").distinct()


def headcount_per_unit(repaired: DataFrame, units: DataFrame) -> DataFrame:
    """Consultants per unit after repair, every unit listed."""
    counts = repaired.groupBy("BusinessUnitID").agg(F.count(F.lit(1)).alias("_n"))
    return units.select("BusinessUnitID", "BusinessUnitName").join(counts, "BusinessUnitID", "left").select(
        "BusinessUnitID", "BusinessUnitName", F.coalesce("_n", F.lit(0)).cast("bigint").alias("Headcount")
    )


def history_overlap_check(history: DataFrame) -> DataFrame:
    """Pairs of one person's history rows whose periods share a day (leaver markers excluded).

    A pair overlaps exactly when the later-starting row starts inside the
    earlier row's period. Each row probes the years its period covers and
    meets the rows starting in those years (equi-join on person and year), so
    only rows that can overlap are compared.
    """
    rows = history.where(
        F.col("ConsultantID").isNotNull()
        & F.col("StartDate").isNotNull()
        & ~F.coalesce(F.col("EventType").isin(*LEAVER_EVENTS), F.lit(False))
        & (F.col("EndDate").isNull() | (F.col("EndDate") >= F.col("StartDate")))
    ).select("ConsultantID", "ID", "StartDate", "EndDate")
    last_year = rows.select(F.max(F.year("StartDate"))).scalar()
    probe_end = F.coalesce(F.year("EndDate"), F.greatest(last_year, F.year("StartDate")))
    probes = rows.select(
        F.col("ConsultantID").alias("_c"), F.col("ID").alias("_rid"), F.col("StartDate").alias("_rs"), F.col("EndDate").alias("_re"),
        F.explode(F.sequence(F.year("StartDate"), probe_end)).alias("_y"),
    )
    starts = rows.withColumn("_y", F.year("StartDate"))
    later = (F.col("StartDate") > F.col("_rs")) | ((F.col("StartDate") == F.col("_rs")) & (F.col("ID") > F.col("_rid")))
    cond = (
        (F.col("ConsultantID") == F.col("_c"))
        & (F.col("_y") == F.col("_yy"))
        & later
        & (F.col("_re").isNull() | (F.col("StartDate") <= F.col("_re")))
    )
    pairs = probes.join(starts.withColumnRenamed("_y", "_yy"), cond)
    return pairs.select(
        "ConsultantID",
        F.least("_rid", "ID").alias("FirstID"),
        F.greatest("_rid", "ID").alias("SecondID"),
        F.col("StartDate").alias("OverlapStart"),
        F.least("_re", "EndDate").alias("OverlapEnd"),
    )


_POSTING = ["ProjectID", "DeliverableID", "Date", "Amount", "Description", "Category", "IsBillable"]


def duplicate_expense_postings(expenses: DataFrame) -> DataFrame:
    """Expense lines posted more than once, each extra copy with the ID that is kept (the smallest)."""
    w = Window.partitionBy(*_POSTING)
    return (
        expenses.withColumn("KeptID", F.min("ProjectExpenseID").over(w))
        .where(F.col("ProjectExpenseID") != F.col("KeptID"))
        .select("ProjectExpenseID", "KeptID", "ProjectID", "Amount")
    )


def client_regions(clients: DataFrame, locations: DataFrame, state_region: dict[str, int]) -> DataFrame:
    """Region (business unit) of each client from its location's state, case and spacing ignored."""
    region = F.create_map(*[x for s, u in sorted(state_region.items()) for x in (F.lit(s.lower()), F.lit(u).cast("bigint"))])
    loc = locations.select(F.col("LocationID").alias("_l"), "State")
    return clients.select("ClientID", "LocationID").join(loc, F.col("LocationID") == F.col("_l"), "left").select(
        "ClientID", "LocationID", "State", F.element_at(region, trimmed_key(F.col("State"))).alias("BusinessUnitID")
    )


def _latin(name: str | None) -> bool | None:
    if name is None:
        return None
    stripped = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return len(stripped) > 0 and all((c.isascii() and c.isalpha()) or c.isspace() for c in stripped)


@F.pandas_udf(T.BooleanType())
def is_latin_name(names: pd.Series) -> pd.Series:
    """True when a name is ASCII letters and white space once accents are removed."""
    return names.map(_latin).astype("object")


def consultant_identity(consultants: DataFrame, domain: str, transliterate=None) -> DataFrame:
    """Latin-script test of names and the standard staff e-mail for Latin names.

    The script test needs Unicode decomposition, the one step done in Python
    (an Arrow-batched pandas UDF); the e-mail is built with built-in functions.
    ``transliterate``, a function from text to text, is applied to names that
    are not Latin before the e-mail is derived; names it cannot make Latin
    still get no e-mail.
    """
    rows = consultants.select(
        "ConsultantID", "FirstName", "LastName",
        is_latin_name("FirstName").alias("FirstLatin"),
        is_latin_name("LastName").alias("LastLatin"),
    )
    if transliterate is not None:
        convert = F.pandas_udf(lambda names: names.map(lambda v: None if v is None else transliterate(v)), T.StringType())
        rows = rows.withColumn("FirstName", F.when(F.col("FirstLatin"), F.col("FirstName")).otherwise(convert("FirstName")))
        rows = rows.withColumn("LastName", F.when(F.col("LastLatin"), F.col("LastName")).otherwise(convert("LastName")))
        usable = F.coalesce(is_latin_name("FirstName") & is_latin_name("LastName"), F.lit(False))
    else:
        usable = None
    parts = F.filter(F.split(F.col("FirstName"), r"(?U)\s+"), lambda p: p != "")
    initials = F.array_join(F.transform(parts, lambda p: F.substring(p, 1, 1)), "")
    surname = F.regexp_replace(F.col("LastName"), r"(?U)\s+", "")
    both = F.coalesce(F.col("FirstLatin") & F.col("LastLatin"), F.lit(False))
    email = F.concat(F.lower(initials), F.lower(surname), F.substring(F.col("ConsultantID"), -4, 4), F.lit("@" + domain))
    return rows.select(
        "ConsultantID", "FirstLatin", "LastLatin",
        (~both).alias("NeedsTransliteration"),
        F.when(both if usable is None else usable, email).alias("ProposedEmail"),
    )


def weighted_unit_assignment(consultants: DataFrame, weights: dict[int, float], seed: int, eligible: list[int] | None = None) -> DataFrame:
    """A repeatable random unit per consultant in proportion to the weights of eligible units."""
    return assign_weighted(consultants, "ConsultantID", weights, seed, eligible, "BusinessUnitID")


def assign_weighted(df: DataFrame, key: str, weights: dict[int, float], seed: int, eligible: list[int] | None = None, output: str = "Category") -> DataFrame:
    """Give every row a category at random in proportion to weights renormalised over the eligible ones.

    The draw is a hash of seed and key, so it does not depend on row order or
    partitioning (people to units, clients to regions, ...).
    """
    units = sorted(eligible if eligible is not None else weights)
    total = sum(weights[u] for u in units)
    u = unit_interval(seed, F.col(key))
    pick, acc = None, 0.0
    for unit in units[:-1]:
        acc += weights[unit] / total
        pick = (F.when(u < F.lit(acc), F.lit(unit)) if pick is None else pick.when(u < F.lit(acc), F.lit(unit)))
    pick = F.lit(units[-1]) if pick is None else pick.otherwise(F.lit(units[-1]))
    return df.select(key, pick.cast("bigint").alias(output))
