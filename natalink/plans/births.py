"""Birth-level tables built from a few files, without restricting births to the linked cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.outcome import is_low_weight, stratum_key
from natalink.names import (
    BIRTH,
    BIRTH_IDENTITY,
    BIRTH_KEY,
    BIRTH_ROW,
    COHORT,
    FEATURES,
    HOUSEHOLD,
    LABEL,
    MEMBER,
    MEMBER_KEY,
    ROW,
    ROW_ID,
    SEX,
    WEIGHT,
    WOMAN,
    WOMAN_KEY,
    YEAR,
)
from natalink.operators.columns import columns_except
from natalink.operators.dedupe import first_per_key
from natalink.operators.joins import Side, join_sides
from natalink.operators.lookup import Lookup, decode
from natalink.operators.packing import pack_values
from natalink.plans import modules
from natalink.plans.linkage import EDUCATION_QUESTIONS, family_join_sides
from natalink.sources import layouts as files
from natalink.sources.survey import Survey

# Features used to measure similarity between pregnancies.
CARE_MEASURES = ("controles_prenatales_num", "consumio_suplemento_hierro_embarazo")
MOTHER_MEASURES = (
    "madre_peso_kg",
    "madre_talla_cm",
    "madre_imc",
    "madre_hemoglobina_ajustada",
    "madre_nivel_anemia",
)


def birth_ids(survey: Survey) -> DataFrame:
    """Return the ID columns of every birth roster record."""
    roster = modules.with_household_id(
        survey.records(files.REC21, [WOMAN, BIRTH, MEMBER])
    )
    return roster.withColumnRenamed(ROW, BIRTH_ROW).select(*BIRTH_IDENTITY)


def sex_by_birth(survey: Survey) -> DataFrame:
    """Return the child's sex from the first roster record of each birth."""
    return first_per_key(
        survey.records(files.REC21, [WOMAN, BIRTH, SEX]), BIRTH_KEY, ROW
    )


def labelled_births(survey: Survey, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Return delivery records that have a weight, with label, stratum and ``extra_columns``."""
    deliveries = survey.records(files.REC41, [WOMAN, BIRTH, WEIGHT, *extra_columns])
    with_weight = deliveries.filter(F.col(WEIGHT).isNotNull())
    with_sex = join_sides(
        with_weight, [Side(sex_by_birth(survey), BIRTH_KEY, reduced=True)]
    )
    return with_sex.withColumn(LABEL, is_low_weight()).select(
        ROW,
        *BIRTH_KEY,
        SEX,
        WEIGHT,
        LABEL,
        stratum_key(YEAR, LABEL).alias("estrato"),
        *extra_columns,
    )


def birth_examples(survey: Survey) -> DataFrame:
    """Return labelled births with complete care and maternal features as a single cohort."""
    mothers = first_per_key(
        survey.records(files.REC42, [WOMAN, *MOTHER_MEASURES]), WOMAN_KEY, ROW
    )
    births = labelled_births(survey, CARE_MEASURES)
    joined = join_sides(births, [Side(mothers, WOMAN_KEY, "inner", reduced=True)])
    feature_columns = [*CARE_MEASURES, *MOTHER_MEASURES]
    return joined.dropna(subset=feature_columns).select(
        F.lit(0).alias(COHORT),
        F.col(ROW).alias(ROW_ID),
        LABEL,
        pack_values(joined, feature_columns, FEATURES),
    )


def link_births_to_parents(survey: Survey) -> DataFrame:
    """Join each birth to the age and education of the child, household head and spouse."""
    sides_by_role = family_join_sides(survey.records(files.RECH1))
    joined = join_sides(birth_ids(survey), list(sides_by_role.values()))
    family = joined.select(
        *BIRTH_IDENTITY, *columns_except(joined, [*BIRTH_IDENTITY, ROW])
    )
    labels = Lookup(survey.codebook(), EDUCATION_QUESTIONS.values())
    return decode(family, labels, EDUCATION_QUESTIONS)


def link_remaining_modules(survey: Survey) -> DataFrame:
    """Join each birth to the data the main linkage omits: HIV, child measures, health, discipline.

    Exact duplicates are dropped before the joins, so only conflicting records cause fan-out.
    """
    sources = [
        (survey.records(files.RE758081, required=False), WOMAN_KEY),
        (survey.records(files.RECH6, required=False), MEMBER_KEY),
        (survey.records(files.CSALUD08, required=False), MEMBER_KEY),
        (modules.discipline(survey).drop(HOUSEHOLD), BIRTH_KEY),
    ]
    sides = [
        Side(*source, collapse=lambda df: df.drop(ROW).distinct()) for source in sources
    ]
    joined = join_sides(birth_ids(survey), sides)
    return joined.select(*BIRTH_IDENTITY, *columns_except(joined, BIRTH_IDENTITY))


def calendar_by_woman(survey: Survey) -> DataFrame:
    """Aggregate the reproductive calendar to one row per woman, so it joins without fan-out.

    Records are deduplicated first, so each array has one entry per column of the calendar form.
    """
    number_column = "calendario_num_columna"
    text_column = "calendario_data_string"
    entries = first_per_key(
        survey.records(files.REC82), [*WOMAN_KEY, number_column], ROW
    )
    aggregated = entries.groupBy(*WOMAN_KEY).agg(
        F.sort_array(F.collect_list(F.struct(number_column, text_column))).alias(
            "entries"
        )
    )
    return modules.with_household_id(aggregated).selectExpr(
        *WOMAN_KEY,
        HOUSEHOLD,
        f"entries.{number_column} AS column_numbers",
        f"entries.{text_column} AS calendars",
    )
