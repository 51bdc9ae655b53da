"""Queries that load typed survey modules and report input validation errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natalink.plans import loading, modules
from natalink.queries.shared import output_path
from natalink.runtime.scratch import materialize
from natalink.sources.lines import check_headers, find_invalid_lines
from natalink.sources.sinks import write_result
from natalink.sources.tables import SurveyTables


def module_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load household members with their household location and insurance."""
    return modules.members(SurveyTables(spark, data_dir))


def module_dwelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each household's utilities, building materials, assets and wealth."""
    return modules.dwelling(SurveyTables(spark, data_dir))


def module_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each interviewed woman's background, language and ethnicity."""
    return modules.women(SurveyTables(spark, data_dir))


def module_births(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the birth roster with each mother's reproductive history."""
    return modules.births(SurveyTables(spark, data_dir))


def module_prenatal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prenatal care, delivery and birth weight data for each recent birth."""
    return modules.prenatal(SurveyTables(spark, data_dir))


def module_child_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three child health files joined per birth, with the mother's anthropometry."""
    return modules.child_health(SurveyTables(spark, data_dir))


def module_autonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each woman's marital status, employment and role in household decisions."""
    return modules.autonomy(SurveyTables(spark, data_dir))


def module_hiv_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each woman's HIV knowledge with her reproductive calendar rows."""
    return modules.hiv_calendar(SurveyTables(spark, data_dir))


def module_violence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each woman's domestic violence responses and whether she has a sibling record."""
    return modules.violence(SurveyTables(spark, data_dir))


def module_anthropometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load women's and children's anthropometric and haemoglobin measurements per member."""
    return modules.anthropometry(SurveyTables(spark, data_dir))


def module_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load child discipline responses, with two multi-select questions encoded as flags."""
    return modules.discipline(SurveyTables(spark, data_dir))


def module_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the adult and child health questionnaires per member."""
    return modules.health(SurveyTables(spark, data_dir))


def module_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each household's participation in seven social programs."""
    return modules.programs(SurveyTables(spark, data_dir))


def load_survey_years(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all 13 modules by year, and return their row and household counts."""
    tables = SurveyTables(spark, data_dir)
    survey = tables.only(tables.years())
    module_tables = loading.load_survey_years(
        survey, output_path(spark, output, "modules")
    )
    return loading.module_sizes(module_tables, survey.years())


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each distinct CSV header against its file's expected columns."""
    return check_headers(SurveyTables(spark, data_dir).lines())


def csv_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all invalid CSV lines, and write the rejected ones to a quarantine table."""
    invalid_lines = materialize(
        find_invalid_lines(SurveyTables(spark, data_dir).lines()), "faults"
    )
    quarantine_path = output_path(spark, output, loading.QUARANTINE_TABLE)
    write_result(invalid_lines.filter("rejected").drop("rejected"), quarantine_path)
    return invalid_lines.drop("header")
