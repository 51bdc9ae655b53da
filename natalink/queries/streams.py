"""Streaming queries that run until all available data in the landed tables is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import YEAR
from natalink.plans.master import survey_master
from natalink.queries.shared import SCORING_YEAR, fit_and_store_model
from natalink.runtime.scratch import scratch_path
from natalink.sources.sinks import write_result
from natalink.sources.tables import SurveyTables
from natalink.streaming import jobs
from natalink.streaming.endpoints import (
    AppendedTable,
    read_parquet_stream,
    process_available_data,
)


def stream_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming delivery records and write each exactly once as accepted or quarantined."""
    return process_available_data(
        *jobs.ingest_deliveries(spark, data_dir, scratch_path(spark, "deliveries"))
    )


def stream_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the member roster, regardless of how late duplicates arrive."""
    return process_available_data(
        *jobs.distinct_members(spark, data_dir, scratch_path(spark, "members"))
    )


def stream_link_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the birth and delivery streams and label the matched records."""
    return process_available_data(
        *jobs.link_deliveries(spark, data_dir, scratch_path(spark, "pairs"))
    )


def stream_monthly_low_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low-weight rate per fieldwork month, including late-arriving records."""
    return process_available_data(
        *jobs.monthly_low_weight(spark, data_dir, scratch_path(spark, "monthly"))
    )


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per model, case and risk tier."""
    return process_available_data(
        *jobs.risk_alerts(spark, data_dir, scratch_path(spark, "alerts"))
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model to the scoring year's linked births as their files arrive."""
    source_path = scratch_path(spark, "master")
    master_df = write_result(survey_master(SurveyTables(spark, data_dir)), source_path)
    model = fit_and_store_model(master_df)
    births_df = read_parquet_stream(spark, source_path, master_df.schema).filter(
        F.col(YEAR) == SCORING_YEAR
    )
    return process_available_data(
        AppendedTable(model.score(births_df), scratch_path(spark, "scored"))
    )
