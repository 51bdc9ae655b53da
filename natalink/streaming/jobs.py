"""Streaming job definitions that connect landed tables to their output sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import BIRTH_KEY
from natalink.plans.births import sex_by_birth
from natalink.runtime.files import Files
from natalink.runtime.scratch import materialize_by_key
from natalink.sources.layouts import REC21, REC41, RECH1, SCORES_TABLE, Layout
from natalink.sources.sinks import read_result, write_result
from natalink.sources.tables import SurveyTables, table_path
from natalink.streaming import transforms
from natalink.streaming.endpoints import (
    SCORES_SCHEMA,
    AppendedTable,
    SummaryTable,
    read_parquet_stream,
    cells_schema,
)

Tables = list[AppendedTable | SummaryTable]


def ingest_deliveries(spark: SparkSession, landed: str, output: str) -> Tables:
    """Ingest valid delivery records, partitioned by year, and quarantine invalid ones."""
    valid_df, invalid_df = transforms.validate_deliveries(
        _read_record_stream(spark, landed, REC41)
    )
    accepted_table = AppendedTable(valid_df, f"{output}/accepted")
    return [accepted_table, AppendedTable(invalid_df, f"{output}/quarantine")]


def distinct_members(spark: SparkSession, landed: str, output: str) -> Tables:
    """Deduplicate household roster records."""
    schema = f"{cells_schema(RECH1)}, source_file string"
    members_df = read_parquet_stream(spark, table_path(landed, RECH1.table), schema)
    roster_df = members_df.filter(F.col("source_file") == RECH1.name)
    return [AppendedTable(transforms.distinct_members(roster_df), output)]


def link_deliveries(spark: SparkSession, landed: str, output: str) -> Tables:
    """Join birth records with their delivery records and label each pair.

    Hot join keys are detected on the job's first run and stored alongside its checkpoint.
    """
    files = Files(spark)
    hot_keys_path = f"{output}/hot_keys"
    if not files.exists(hot_keys_path) and not files.exists(f"{output}/checkpoint"):
        snapshot_dfs = (
            spark.read.schema(cells_schema(layout)).parquet(
                table_path(landed, layout.table)
            )
            for layout in (REC21, REC41)
        )
        if (detected_keys_df := transforms.hot_birth_keys(*snapshot_dfs)) is not None:
            write_result(detected_keys_df, hot_keys_path)
    hot_keys_df = (
        read_result(spark, hot_keys_path) if files.exists(hot_keys_path) else None
    )
    births_df = _read_record_stream(spark, landed, REC21)
    deliveries_df = _read_record_stream(spark, landed, REC41)
    return [
        AppendedTable(
            transforms.join_births_with_deliveries(
                births_df, deliveries_df, hot_keys_df
            ),
            output,
        )
    ]


def monthly_low_weight(spark: SparkSession, landed: str, output: str) -> Tables:
    """Compute monthly low birth weight rates using a birth roster snapshot taken at job start."""
    sex_lookup_df = materialize_by_key(
        sex_by_birth(SurveyTables(spark, landed)), BIRTH_KEY, "sexes"
    )
    monthly_rates_df = transforms.monthly_low_weight(
        _read_record_stream(spark, landed, REC41), sex_lookup_df
    )
    return [SummaryTable(monthly_rates_df, output)]


def risk_alerts(spark: SparkSession, landed: str, output: str) -> Tables:
    """Emit one alert per model, case and risk tier."""
    scores_df = read_parquet_stream(
        spark, table_path(landed, SCORES_TABLE), SCORES_SCHEMA
    )
    return [AppendedTable(transforms.risk_alerts(scores_df), output)]


JOBS = {
    job.__name__: job
    for job in (
        ingest_deliveries,
        distinct_members,
        link_deliveries,
        monthly_low_weight,
        risk_alerts,
    )
}


def _read_record_stream(spark: SparkSession, landed: str, layout: Layout) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(landed, layout.table), cells_schema(layout)
    )
