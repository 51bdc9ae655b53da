"""Load the survey modules into typed tables partitioned by year."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import HOUSEHOLD, YEAR
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.columns import union_tagged
from natalink.operators.packing import data_columns
from natalink.plans.modules import MODULES
from natalink.runtime.session import run_concurrently
from natalink.sources.layouts import LAYOUTS
from natalink.sources.lines import find_invalid_lines
from natalink.sources.sinks import YearlyTable
from natalink.sources.survey import Survey

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_lines"


def rejected_lines(survey: Survey) -> DataFrame:
    """Return the lines that cannot be loaded, each with its header and rejection reason."""
    return (
        find_invalid_lines(survey.lines(), survey.line_layouts)
        .filter("rejected")
        .drop("rejected")
    )


def load_survey_years(
    survey: Survey,
    output_dir: str,
    modules: Iterable[str] = MODULES,
    reload: bool = False,
) -> dict[str, DataFrame]:
    """Write the modules for each survey year under ``output_dir`` and return the stored tables.

    Invalid lines are quarantined in ``rejected_lines``; skipped files are logged and listed in
    ``survey.skipped``. Completed year partitions are skipped, so an interrupted run can resume.
    With ``reload`` they are overwritten; partitions for other years are left untouched.
    """
    modules, years = list(modules), survey.years()

    def load_table(name: str, read) -> None:
        table = YearlyTable(survey.spark, f"{output_dir}/{name}")
        completed = set() if reload else set(table.years())
        pending = [year for year in years if year not in completed]
        if pending or not completed:
            table.replace_years(read(survey.only(pending)), pending)
            written = table.read(pending)
            shape = written.count(), len(data_columns(written.drop(YEAR)))
            log.info(
                "%s: stored %d rows of %d columns for %s",
                name,
                *shape,
                ", ".join(pending),
            )

    survey.report_gaps(LAYOUTS)
    # Load the quarantine first: it scans every CSV line, and the modules reuse the staged data.
    load_table(QUARANTINE_TABLE, rejected_lines)
    run_concurrently(
        survey.spark, (partial(load_table, name, MODULES[name]) for name in modules)
    )
    tables = read_stored_modules(
        survey.spark, output_dir, [*modules, QUARANTINE_TABLE], years
    )
    if n_rejected := tables.pop(QUARANTINE_TABLE).count():
        log.warning(
            "%d unusable lines were set aside in %s/%s",
            n_rejected,
            output_dir,
            QUARANTINE_TABLE,
        )
    return tables


def read_stored_modules(
    spark: SparkSession,
    output_dir: str,
    modules: Iterable[str] = MODULES,
    years: list[str] | None = None,
) -> dict[str, DataFrame]:
    return {
        name: YearlyTable(spark, f"{output_dir}/{name}").read(years) for name in modules
    }


def module_sizes(modules: dict[str, DataFrame], years: Iterable[str]) -> DataFrame:
    """Count rows and distinct households per year and module, reporting 0 for empty modules."""
    households = {name: df.select(YEAR, HOUSEHOLD) for name, df in modules.items()}
    tagged = union_tagged(households, "module_name").withColumn("row", F.lit(1))
    placeholders = [(name, year, None, 0) for year in years for name in modules]
    padded = tagged.union(
        create_local_dataframe(
            tagged.sparkSession, placeholders, tagged.schema.toNullable()
        )
    )
    return padded.groupBy(YEAR, "module_name").agg(
        F.sum("row").alias("n_rows"), F.count_distinct(HOUSEHOLD).alias("n_households")
    )
