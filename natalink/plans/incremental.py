"""Incrementally update stored tables with corrections and new survey years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.names import BIRTH, BIRTH_KEY, ROW, WOMAN, YEAR
from natalink.operators.columns import columns_except
from natalink.operators.packing import assemble_array, packed_columns
from natalink.plans.linkage import OTHER_VALUES, link_survey
from natalink.plans.master import (
    ID_AND_LOCATION_COLUMNS,
    add_provinces,
    dedupe_across_years,
)
from natalink.plans.modules import with_household_id
from natalink.runtime.scratch import materialize
from natalink.runtime.session import run_concurrently
from natalink.sources.layouts import REC41
from natalink.sources.sinks import KeyedTable, YearlyTable
from natalink.sources.survey import Survey, read_fields
from natalink.sources.tables import distinct_years

SENT_AT = "sent_at"
ARRIVAL_COLUMNS = (ROW, YEAR, SENT_AT)
HAS_BIRTH_KEY = f"{WOMAN} IS NOT NULL AND {BIRTH} IS NOT NULL"


def read_deliveries(
    cells: DataFrame, keep: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Parse a batch or stream of raw delivery records into typed columns."""
    return with_household_id(read_fields(cells, REC41.fields, keep))


def upsert_deliveries(
    cells: DataFrame, target: KeyedTable, quarantine: KeyedTable
) -> None:
    """Upsert raw delivery records into ``target``, keeping the latest version of each birth.

    Records without a complete birth key are quarantined with their raw values.
    """
    records = read_deliveries(cells, keep=cells.columns)
    invalid = records.filter(f"NOT ({HAS_BIRTH_KEY})").select(*cells.columns)
    valid = records.filter(HAS_BIRTH_KEY).drop(*columns_except(cells, ARRIVAL_COLUMNS))
    run_concurrently(
        cells.sparkSession,
        [
            lambda: target.upsert(valid, BIRTH_KEY, [SENT_AT, ROW]),
            lambda: quarantine.upsert(invalid, [YEAR, ROW], [SENT_AT]),
        ],
    )


def add_survey_year(master: YearlyTable, survey: Survey, year: str) -> None:
    """Link a single new year and merge it into the stored master table.

    The result matches a full rebuild: earlier rows are removed if the new year has a row with the
    same answers, even if that row is later dropped for having no matching province. Unchanged year
    partitions are not rewritten.
    """
    earlier_years = [
        stored_year for stored_year in master.years() if stored_year != year
    ]
    if any(stored_year > year for stored_year in earlier_years):
        raise ValueError(
            f"{year} is not the latest year; rebuild the master table instead"
        )
    incoming = materialize(
        dedupe_across_years(link_survey(survey.only([year]))), "new-year"
    )
    output = add_provinces(incoming, survey.provinces())
    changed_years = []
    if earlier_years:
        scalar_columns = columns_except(
            incoming, [*ID_AND_LOCATION_COLUMNS, OTHER_VALUES]
        )
        packed_names = packed_columns(incoming)[OTHER_VALUES]

        def with_dedupe_keys(df: DataFrame) -> DataFrame:
            answers = F.struct(
                *scalar_columns, assemble_array(df, packed_names).alias("numbers")
            )
            return df.withColumn("answers", answers).withColumn(
                "digest", F.xxhash64("answers")
            )

        # Put the hash first so that nearly all sort comparisons skip the answers struct.
        join_keys = ["digest", "answers"]
        existing = with_dedupe_keys(master.read(earlier_years))
        duplicates = existing.select(*join_keys, YEAR).join(
            with_dedupe_keys(incoming), join_keys, "left_semi"
        )
        superseded = materialize(duplicates, "superseded")
        changed_years = distinct_years(superseded)
        retained = existing.filter(F.col(YEAR).isin(changed_years)).join(
            superseded, join_keys, "left_anti"
        )
        output = output.unionByName(retained.drop(*join_keys))
    master.replace_years(output, [year, *changed_years])
