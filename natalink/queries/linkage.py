"""Queries that link birth and household records across survey files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalink.plans import attrition, births, households, incremental, linkage, master
from natalink.queries.shared import output_path
from natalink.runtime.scratch import scratch_path
from natalink.sources.layouts import REC21, REC41
from natalink.sources.sinks import KeyedTable, YearlyTable
from natalink.sources.tables import SurveyTables, distinct_years


def link_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join nine modules into decoded birth records, deduplicated within each year.

    Row and column counts are reported to the session's query listeners as the ``linked`` metrics.
    """
    return linkage.link_survey(SurveyTables(spark, data_dir), counts="linked")


def build_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the linked births of all years with province statistics and distance to the capital.

    Row and column counts are reported to the session's query listeners as the ``master`` metrics.
    """
    return master.survey_master(SurveyTables(spark, data_dir), counts="master")


def master_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the master table, latest year first."""
    return master.preview(master.survey_master(SurveyTables(spark, data_dir)))


def linkage_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and births per year after each of the 14 linkage stages."""
    return attrition.linkage_attrition(
        attrition.trace_births(SurveyTables(spark, data_dir))
    )


def unlinked_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth missing from the master table, with the stage that dropped it."""
    return attrition.unlinked_births(
        attrition.trace_births(SurveyTables(spark, data_dir))
    )


def birth_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth with the age and education of the child, household head and spouse."""
    return births.link_births_to_parents(SurveyTables(spark, data_dir))


def link_remaining_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each birth to the four modules excluded from the main linkage."""
    return births.link_remaining_modules(SurveyTables(spark, data_dir))


def calendar_by_woman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the reproductive calendar to one row per woman."""
    return births.calendar_by_woman(SurveyTables(spark, data_dir))


def decode_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map dwelling response codes to their labels."""
    return households.decode_dwellings(SurveyTables(spark, data_dir))


def dedupe_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate dwelling records across IDs and years."""
    return households.dedupe_dwellings(SurveyTables(spark, data_dir))


def capital_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's province and its distance to the provincial capital."""
    return households.household_capital_distances(SurveyTables(spark, data_dir))


def upsert_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the mid-year and year-end batches, and return the current version of each delivery."""
    records = SurveyTables(spark, data_dir).table(REC41.table)
    target = KeyedTable(spark, output_path(spark, output, "current"))
    quarantine = KeyedTable(spark, output_path(spark, output, "keyless"))
    mid_year_filter = f"month({incremental.SENT_AT}) <= 6"
    for batch_filter in (mid_year_filter, f"({mid_year_filter}) IS NOT TRUE"):
        incremental.upsert_deliveries(records.filter(batch_filter), target, quarantine)
    return target.read()


def add_survey_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table for earlier years, merge in the latest year and return the result."""
    survey = SurveyTables(spark, data_dir)
    target = YearlyTable(spark, scratch_path(spark, "master"))
    years = distinct_years(survey.cells(REC21))
    target.replace_years(master.survey_master(survey.only(years[:-1])), years[:-1])
    if years:
        incremental.add_survey_year(target, survey, years[-1])
    return target.read()
