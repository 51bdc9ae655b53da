"""Household-level tables: decoded and deduplicated dwellings, and distances to capitals."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from natalink.functions.cells import CellType
from natalink.functions.ordering import descending_text_sort_key
from natalink.names import DISTANCE, HOUSEHOLD, PROVINCE, ROW, YEAR
from natalink.operators.dedupe import dedupe_ignoring
from natalink.operators.lookup import Lookup, decode
from natalink.plans import modules
from natalink.plans.linkage import DWELLING_QUESTIONS
from natalink.plans.master import LOCATION_COLUMNS, join_provinces
from natalink.sources import layouts as files
from natalink.sources.survey import Survey, read_fields


def decode_dwellings(survey: Survey) -> DataFrame:
    """Map service and material codes to labels. Unmapped values keep their cleaned text."""
    text_fields = (
        replace(files.RECH23.field(name), kind=CellType.TEXT)
        for name in (HOUSEHOLD, *DWELLING_QUESTIONS)
    )
    answers = read_fields(survey.cells(files.RECH23), text_fields, keep=(ROW, YEAR))
    labels = Lookup(survey.codebook(), DWELLING_QUESTIONS.values())
    return decode(answers, labels, DWELLING_QUESTIONS)


def dedupe_dwellings(survey: Survey) -> DataFrame:
    """Deduplicate dwellings by answers, ignoring IDs; keep the first row of the latest year."""
    latest_first = [descending_text_sort_key(YEAR), ROW]
    return dedupe_ignoring(
        modules.dwelling(survey), [ROW, YEAR, HOUSEHOLD], latest_first
    )


def household_capital_distances(survey: Survey) -> DataFrame:
    """Return the distance to the provincial capital per household record with a known province."""
    with_province = join_provinces(
        survey.records(files.RECH0, [HOUSEHOLD, *LOCATION_COLUMNS]), survey.provinces()
    )
    return with_province.select(
        ROW, YEAR, HOUSEHOLD, PROVINCE, "macroregion_inei", DISTANCE
    )
