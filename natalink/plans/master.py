"""The master table: linked births of all years, with province data and distance to the capital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.geo import great_circle_km, to_province_code
from natalink.functions.ordering import nulls_last, descending_text_sort_key
from natalink.names import BIRTH_IDENTITY, BIRTH_ROW, DISTANCE, PROVINCE, YEAR
from natalink.operators.dedupe import (
    Counts,
    dedupe_ignoring,
    dedupe_stored,
    observe_dedup_counts,
)
from natalink.operators.joins import join_dimension
from natalink.operators.packing import pack
from natalink.plans import linkage
from natalink.sources.survey import Survey

LOCATION_COLUMNS = ("ubigeo", "latitud", "longitud")
# Ignored in deduplication: a resubmitted household gets new IDs and may change year and location.
ID_AND_LOCATION_COLUMNS = (*BIRTH_IDENTITY, *LOCATION_COLUMNS)
LEADING_COLUMNS = (
    *linkage.LEADING_COLUMNS,
    "departamento",
    "macroregion_inei",
    DISTANCE,
)


def dedupe_across_years(
    linked: DataFrame, counts: Counts = None, stored: bool = False
) -> DataFrame:
    """Deduplicate births with identical answers, keeping the first row of the latest year.

    Set ``stored`` if the input is read from files, so only candidate duplicates are shuffled.
    """
    dedupe = dedupe_stored if stored else dedupe_ignoring
    order_by = [
        descending_text_sort_key(YEAR),
        BIRTH_ROW,
        *map(nulls_last, LOCATION_COLUMNS),
    ]
    return observe_dedup_counts(
        dedupe(linked, ID_AND_LOCATION_COLUMNS, order_by), counts
    )


def join_provinces(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add province attributes and distance to the provincial capital, dropping unmatched rows."""
    with_province_code = df.withColumn(PROVINCE, to_province_code("ubigeo"))
    joined = join_dimension(with_province_code, provinces, [PROVINCE], "inner")
    distance = great_circle_km("latitud", "longitud", "latitude", "longitude")
    return joined.withColumn(DISTANCE, distance)


def add_provinces(linked: DataFrame, provinces: DataFrame) -> DataFrame:
    """Apply :func:`join_provinces` and pack numeric province attributes into ``other_values``."""
    return pack(
        join_provinces(linked, provinces),
        LEADING_COLUMNS,
        linkage.OTHER_VALUES,
        drop=[PROVINCE],
    )


def build_master(
    linked: DataFrame, provinces: DataFrame, counts: Counts = None
) -> DataFrame:
    """Deduplicate linked births across years and join provinces, dropping unmatched births."""
    return add_provinces(dedupe_across_years(linked, counts), provinces)


def survey_master(survey: Survey, counts: Counts = None) -> DataFrame:
    """Run :func:`build_master` directly on the survey files.

    A row kept by cross-year deduplication is also kept within its year, so a single pass is
    enough unless ``counts`` requests the number of linked births.
    """
    link = linkage.join_modules if counts is None else linkage.link_births
    linked = link(linkage.read_linked_modules(survey), survey.codebook())
    return build_master(linked, survey.provinces(), counts)


def preview(master: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` rows in file order, latest year first."""
    return master.orderBy(F.desc(YEAR), *master.columns).limit(n_rows)
