"""The 13 survey modules, each built from one to four files.

Joins match within a year, null keys never match, and duplicate records are kept: every combination
of matching records produces a row. Each function reads all years of its source.

With ``collapse``, a module deduplicates its secondary files before joining and records in
``n_copies`` how many identical rows each row represents. This avoids fan-out from duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.answers import has_option, extract_household_id, yes_flag
from natalink.names import (
    BIRTH_KEY,
    HOUSEHOLD,
    HOUSEHOLD_KEY,
    MEMBER_KEY,
    ROW,
    WOMAN,
    WOMAN_KEY,
    YEAR,
)
from natalink.operators.columns import select_present, union_all
from natalink.operators.dedupe import COPIES, collapse_copies
from natalink.operators.joins import Side, join_exists_flag, join_sides
from natalink.runtime.session import run_concurrently
from natalink.sources import layouts as files
from natalink.sources.layouts import Layout
from natalink.sources.survey import Survey, read_fields
from natalink.sources.tables import distinct_years

CHILD_HEALTH_FILES = (files.REC43, files.REC95, files.DIT)

# The option to flag in each multi-select question: explaining behaviour and physical punishment.
DISCIPLINE_OPTIONS = {
    "disciplina_madre_explica_conducta": "K",
    "disciplina_padre_castigo_fisico": "E",
}


def with_household_id(df: DataFrame) -> DataFrame:
    """Derive the household ID for records that only have the woman's ID."""
    return df.withColumn(HOUSEHOLD, extract_household_id(WOMAN))


def _field_names(*layouts: Layout) -> list[str]:
    return list(dict.fromkeys(name for layout in layouts for name in layout.names))


def _build_join_side(
    records: DataFrame, keys: Sequence[str], how: str, collapse: bool
) -> Side:
    return Side(records, keys, how, collapse=_distinct_records if collapse else None)


def _distinct_records(records: DataFrame) -> DataFrame:
    return collapse_copies(records.drop(ROW))


def _join_optional_file(
    survey: Survey, base: Layout, optional: Layout, keys: Sequence[str], collapse: bool
) -> DataFrame:
    """Left join an optional file to a required base file."""
    side = _build_join_side(
        survey.records(optional, required=False), keys, "left", collapse
    )
    joined = join_sides(survey.records(base), [side])
    return select_present(joined, [ROW, YEAR, *_field_names(base, optional), COPIES])


def _combine_member_files(survey: Survey, *layouts: Layout) -> DataFrame:
    """Full outer join optional files on the member key."""
    first, *others = (survey.records(layout, required=False) for layout in layouts)
    joined = join_sides(first, [Side(other, MEMBER_KEY, "full") for other in others])
    return joined.selectExpr(YEAR, *_field_names(*layouts))


def members(survey: Survey, collapse: bool = False) -> DataFrame:
    """Return the household roster with each member's household location and insurance."""
    sides = [
        _build_join_side(survey.records(files.RECH0), HOUSEHOLD_KEY, "left", collapse),
        _build_join_side(
            survey.records(files.RECH4, required=False), MEMBER_KEY, "left", collapse
        ),
    ]
    joined = join_sides(survey.records(files.RECH1), sides)
    columns = _field_names(files.RECH1, files.RECH0, files.RECH4)
    return select_present(joined, [ROW, YEAR, *columns, COPIES])


def dwelling(survey: Survey) -> DataFrame:
    """Return each household's services, building materials, assets and wealth."""
    return survey.records(files.RECH23)


def women(survey: Survey, collapse: bool = False) -> DataFrame:
    """Return each interviewed woman's background, language and ethnicity."""
    return _join_optional_file(survey, files.REC0111, files.REC91, WOMAN_KEY, collapse)


def births(survey: Survey, collapse: bool = False) -> DataFrame:
    """Return the birth roster joined to each mother's reproductive history."""
    return with_household_id(
        _join_optional_file(survey, files.REC21, files.RE223132, WOMAN_KEY, collapse)
    )


def prenatal(survey: Survey, collapse: bool = False) -> DataFrame:
    """Return prenatal care, delivery and birth weight (in grams) for each recent birth."""
    return with_household_id(
        _join_optional_file(survey, files.REC41, files.REC94, BIRTH_KEY, collapse)
    )


def child_health(survey: Survey, collapse: bool = False) -> DataFrame:
    """Full outer join the three child health files and add the mother's body measurements."""
    survey.require_any(CHILD_HEALTH_FILES)
    first, *others = (
        survey.records(layout, required=False) for layout in CHILD_HEALTH_FILES
    )
    sides = [_build_join_side(other, BIRTH_KEY, "full", collapse) for other in others]
    sides.append(
        _build_join_side(
            survey.records(files.REC42, required=False), WOMAN_KEY, "left", collapse
        )
    )
    columns = _field_names(*CHILD_HEALTH_FILES, files.REC42)
    return with_household_id(
        select_present(join_sides(first, sides), [YEAR, *columns, COPIES])
    )


def autonomy(survey: Survey) -> DataFrame:
    """Return each woman's marital status, employment and role in household decisions."""
    return with_household_id(survey.records(files.RE516171))


def hiv_calendar(survey: Survey) -> DataFrame:
    """Return each woman's HIV knowledge, repeated for each of her calendar rows.

    For years with no HIV records, the calendar rows are kept with null HIV columns.
    """
    knowledge = survey.records(files.RE758081, required=False)
    calendar = survey.records(files.REC82, required=False)
    calendar_only = calendar.filter(~F.col(YEAR).isin(distinct_years(knowledge)))
    combined = with_household_id(
        union_all([join_sides(knowledge, [Side(calendar, WOMAN_KEY)]), calendar_only])
    )
    calendar_columns = [name for name in files.REC82.names if name != WOMAN]
    return combined.selectExpr(
        ROW, YEAR, *files.RE758081.names, HOUSEHOLD, *calendar_columns
    )


def violence(survey: Survey) -> DataFrame:
    """Return each woman's domestic violence answers and whether she has any sibling records."""
    answers = with_household_id(survey.records(files.REC84DV))
    siblings = survey.records(files.REC83, required=False)
    flag = "reporto_mortalidad_hermanas"
    return join_exists_flag(answers, siblings, WOMAN_KEY, flag).selectExpr(
        *answers.columns, flag
    )


def anthropometry(survey: Survey) -> DataFrame:
    """Return women's and children's body and haemoglobin measurements per household member."""
    return _combine_member_files(survey, files.RECH5, files.RECH6)


def discipline(survey: Survey) -> DataFrame:
    """Return child discipline answers, converting two multi-select questions to flags."""
    flags = {
        name: has_option(name, option) for name, option in DISCIPLINE_OPTIONS.items()
    }
    return with_household_id(survey.records(files.DISCIPLINE).withColumns(flags))


def health(survey: Survey) -> DataFrame:
    """Return the adult and child health questionnaires per household member."""
    return _combine_member_files(survey, files.CSALUD01, files.CSALUD08)


def programs(survey: Survey) -> DataFrame:
    """Return 0/1 flags for each household's use of seven social programs.

    A flag is null if the source file lacks the question.
    """
    questions = [files.PROGRAMS.field(name) for name in files.PROGRAMS.answers]
    passthrough_columns = [ROW, YEAR, *(question.raw for question in questions)]
    answers = read_fields(
        survey.cells(files.PROGRAMS), files.PROGRAMS.fields, passthrough_columns
    )
    flags = (
        F.when(F.isnotnull(q.raw), yes_flag(q.name)).alias(q.name) for q in questions
    )
    return answers.select(ROW, YEAR, HOUSEHOLD, *flags)


MODULES: dict[str, Callable[[Survey], DataFrame]] = {
    module.__name__: module
    for module in (
        members,
        dwelling,
        women,
        births,
        prenatal,
        child_health,
        autonomy,
        hiv_calendar,
        violence,
        anthropometry,
        discipline,
        health,
        programs,
    )
}
_COLLAPSIBLE_MODULES = (members, women, births, prenatal, child_health)


def read_modules(
    survey: Survey, names: Iterable[str] = MODULES, collapse: bool = False
) -> dict[str, DataFrame]:
    """Read the named modules, resolving and validating their files concurrently."""

    def read(name: str) -> DataFrame:
        module = MODULES[name]
        return (
            module(survey, collapse)
            if module in _COLLAPSIBLE_MODULES
            else module(survey)
        )

    names = list(names)
    return dict(
        zip(names, run_concurrently(survey.spark, (partial(read, n) for n in names)))
    )
