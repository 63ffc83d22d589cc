"""Workforce jobs: titles in force, rosters, history rebuilds, headcount plans and promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from firmlens.operators import workforce as wf
from firmlens.rules import (
    EXPANSION_THRESHOLDS,
    HEADCOUNT_SHARE,
    LAYOFF_SHARE,
    PROMOTION_MIN_YEARS,
    TITLES,
)
from firmlens.sources.tables import Tables


def title_as_of(spark: SparkSession, source: str, as_of: str = "2016-06-30") -> DataFrame:
    """The title history row in force for each consultant on a date."""
    return wf.title_as_of(Tables(spark, source).title_history, as_of)


def active_roster(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Consultants still employed in a year."""
    t = Tables(spark, source)
    return wf.active_roster(t.consultants, t.title_history, year)


def years_in_role(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Years in the current title at the start of a year."""
    return wf.years_in_role(Tables(spark, source).title_history, year)


def history_from_events(spark: SparkSession, source: str) -> DataFrame:
    """Type-2 title history rebuilt from the hire, promotion and exit events."""
    return wf.history_from_events(Tables(spark, source).title_history)


def annual_raises(spark: SparkSession, source: str, end_year: int = 2018, raise_rate: str = "0.03") -> DataFrame:
    """Open history rows rolled forward with yearly raises."""
    return wf.annual_raises(Tables(spark, source).title_history, end_year, raise_rate)


def workforce_movement(spark: SparkSession, source: str) -> DataFrame:
    """Yearly hires, promotions, leavers and headcount."""
    return wf.workforce_movement(Tables(spark, source).title_history)


def headcount_by_unit_month(spark: SparkSession, source: str, first_month_end: str = "2015-01-31", last_month_end: str = "2016-12-31") -> DataFrame:
    """Month-end headcount per unit and title."""
    t = Tables(spark, source)
    return wf.headcount_by_unit_month(t.title_history, t.consultants, first_month_end, last_month_end)


def _titles(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(t,) for t in TITLES], "TitleID bigint")


def average_experience_by_title(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Average years since hire of each title's holders at the start of a year."""
    t = Tables(spark, source)
    return wf.average_experience_by_title(t.consultants, t.title_history, year, _titles(spark))


def expansion_milestones(spark: SparkSession, source: str) -> DataFrame:
    """Year each new business unit opens from cumulative hires."""
    return wf.expansion_milestones(Tables(spark, source).consultants, EXPANSION_THRESHOLDS)


def headcount_gap(spark: SparkSession, source: str, growth: str = "0.2", year: int = 2016) -> DataFrame:
    """Target pyramid for the grown headcount and vacancies per title."""
    roster = active_roster(spark, source, year)
    return wf.headcount_gap(roster, growth, HEADCOUNT_SHARE)


def demand_plan(spark: SparkSession, source: str, year: int = 2016, growth: dict[int, str] | None = None) -> DataFrame:
    """Yearly headcount and monthly project targets."""
    roster = active_roster(spark, source, year)
    return wf.demand_plan(roster, growth or {2017: "0.20", 2018: "0.10"})


def promotion_scores(spark: SparkSession, source: str, year: int = 2016) -> DataFrame:
    """Promotion readiness score per active consultant."""
    return wf.promotion_scores(active_roster(spark, source, year), years_in_role(spark, source, year), year, PROMOTION_MIN_YEARS)


def select_reductions(spark: SparkSession, source: str, growth: float = -0.1, year: int = 2016) -> DataFrame:
    """People laid off under negative growth."""
    return wf.select_reductions(active_roster(spark, source, year), years_in_role(spark, source, year), growth, LAYOFF_SHARE)


def select_promotions(spark: SparkSession, source: str, year: int = 2016, growth: str = "0.2") -> DataFrame:
    """Top scorers of each title promoted up to the vacancies above."""
    return wf.select_promotions(promotion_scores(spark, source, year), headcount_gap(spark, source, growth, year))


def active_units(spark: SparkSession, source: str, year: int = 2015) -> DataFrame:
    """Business units that had someone hired by a year."""
    t = Tables(spark, source)
    return wf.active_units(t.business_units, t.consultants, year)
