"""Link nine modules into one decoded row per birth.

The output is deduplicated, so files and modules are reduced to distinct rows with a copy count
before they are joined. This prevents join fan-out from duplicate records, and the product of the
counts gives the number of rows that the joins would produce without deduplication.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.ordering import nulls_last
from natalink.names import (
    BIRTH_IDENTITY,
    BIRTH_KEY,
    BIRTH_ROW,
    HOUSEHOLD,
    HOUSEHOLD_KEY,
    IDS,
    MEMBER_KEY,
    ROW,
    WEIGHT,
    WOMAN,
    WOMAN_KEY,
    YEAR,
)
from natalink.operators.columns import select_present, text_columns, union_all
from natalink.operators.dedupe import (
    COPIES,
    Counts,
    dedupe_ignoring,
    dedupe_stored,
    observe_dedup_counts,
    sum_copies,
)
from natalink.operators.joins import Side, Skew, join_sides, get_join_skew
from natalink.operators.lookup import Lookup, decode
from natalink.operators.packing import pack, unpack
from natalink.plans.modules import CHILD_HEALTH_FILES, read_modules
from natalink.runtime.session import run_concurrently
from natalink.sources import layouts as files
from natalink.sources.survey import Survey

LINKED_MODULES = (
    "members",
    "dwelling",
    "women",
    "births",
    "prenatal",
    "child_health",
    "autonomy",
    "violence",
    "programs",
)
REQUIRED_FILES = (
    files.RECH0,
    files.RECH1,
    files.RECH23,
    files.REC0111,
    files.REC21,
    files.REC41,
    files.RE516171,
    files.REC84DV,
    files.PROGRAMS,
)

# Codes for a member's relationship to the household head.
HEAD, SPOUSE = 1, 2
RELATION = "parentesco_jefe_hogar"
LOCATION = ("ubigeo", "latitud", "longitud", "altitud_metros")

# Module columns that the study does not use.
UNUSED_COLUMNS = (
    "edad_jefe_hogar",
    "edad_mujer",
    "area_residencia_mujer",
    "nivel_educativo_mujer",
    "religion_mujer",
    "se_hizo_prueba_anemia_embarazo",
    "dx_anemia_embarazo",
    "recibio_tratamiento_hierro_embarazo",
    "cumplio_tratamiento_hierro_embarazo",
)
MOTHER_NAMES = {"idioma_materno": "idioma_madre", "etnicidad_mujer": "etnicidad_madre"}

# Map each column to the codebook question used to decode it.
EDUCATION_QUESTIONS = {
    f"educacion_{role}": "hv109" for role in ("nino", "padre", "madre")
}
DWELLING_QUESTIONS = {
    "fuente_agua_beber": "hv201",
    "tipo_servicio_higienico": "hv205",
    "material_piso": "hv213",
    "material_paredes": "hv214",
    "material_techo": "hv215",
    "combustible_cocina": "hv226",
}
QUESTIONS = {
    **EDUCATION_QUESTIONS,
    **DWELLING_QUESTIONS,
    "idioma_madre": "s119",
    "etnicidad_madre": "s119d",
    "lugar_parto": "m15",
}

OTHER_VALUES = "other_values"
LEADING_COLUMNS = (
    *BIRTH_IDENTITY,
    "educacion_nino",
    "educacion_padre",
    "ubigeo",
    "latitud",
    "longitud",
    "educacion_madre",
    *DWELLING_QUESTIONS,
    "idioma_madre",
    "etnicidad_madre",
    "lugar_parto",
    WEIGHT,
)

# Joins on the same key are adjacent to share a shuffle. Births are already partitioned by woman.
JOIN_ORDER = (
    "autonomy",
    "violence",
    "prenatal",
    "child_health",
    "women",
    "child",
    "programs",
    "head",
    "spouse",
    "dwelling",
)
# These have one row per record of a single file, so their join keys are sampled at scan time.
SINGLE_FILE_JOINS = ("autonomy", "violence", "programs", "dwelling")


def check_required_files(survey: Survey) -> None:
    """Fail fast if a file or column required by the master table is missing."""
    for layout in REQUIRED_FILES:
        survey.check(layout)
    survey.require_any(CHILD_HEALTH_FILES)
    survey.report_gaps(REQUIRED_FILES)
    survey.provinces()


def family_join_sides(
    roster: DataFrame, head_columns: Sequence[str] = ()
) -> dict[str, Side]:
    """Build the child, head and spouse join sides from the household roster.

    The head is treated as the father and the spouse as the mother, regardless of sex.
    """

    def build_side(
        members: DataFrame, suffix: str, keys: Sequence[str], *extra_columns: str
    ) -> Side:
        renames = {
            "edad_anios": f"edad_{suffix}",
            "nivel_educativo": f"educacion_{suffix}",
        }
        columns = [ROW, *keys, *renames.values(), *extra_columns, COPIES]
        return Side(select_present(members.withColumnsRenamed(renames), columns), keys)

    relation = F.col(RELATION)
    return {
        "child": build_side(roster, "nino", MEMBER_KEY),
        "head": build_side(
            roster.filter(relation == HEAD), "padre", HOUSEHOLD_KEY, *head_columns
        ),
        "spouse": build_side(roster.filter(relation == SPOUSE), "madre", HOUSEHOLD_KEY),
    }


def build_join_steps(modules: Mapping[str, DataFrame]) -> dict[str, Side]:
    """Build the join steps for births, in reporting order. The inner joins define the cohort."""
    if missing := [name for name in LINKED_MODULES if modules.get(name) is None]:
        raise ValueError(f"The linkage needs module {', '.join(missing)}")

    def build_step(name: str, keys: Sequence[str], how: str = "inner") -> Side:
        derived = [] if HOUSEHOLD in keys else [HOUSEHOLD]
        df = (
            modules[name]
            .drop(*UNUSED_COLUMNS, *derived)
            .withColumnsRenamed(MOTHER_NAMES)
        )
        return Side(df, keys, how)

    return family_join_sides(modules["members"], LOCATION) | {
        "dwelling": build_step("dwelling", HOUSEHOLD_KEY, "left"),
        "women": build_step("women", (YEAR, HOUSEHOLD, WOMAN)),
        "prenatal": build_step("prenatal", BIRTH_KEY),
        "child_health": build_step("child_health", BIRTH_KEY),
        "autonomy": build_step("autonomy", WOMAN_KEY),
        "violence": build_step("violence", WOMAN_KEY),
        "programs": build_step("programs", HOUSEHOLD_KEY),
    }


def read_linked_modules(survey: Survey) -> dict[str, DataFrame]:
    """Read the linkage modules and report years that lose their births to a missing file."""
    modules, _ = run_concurrently(
        survey.spark,
        [
            lambda: read_modules(survey, LINKED_MODULES, collapse=True),
            lambda: survey.report_gaps(REQUIRED_FILES),
        ],
    )
    return modules


def birth_keys(modules: Mapping[str, DataFrame]) -> DataFrame:
    """Return the birth roster IDs. Selecting distinct rows lets Spark prune the module's joins."""
    return modules["births"].select(ROW, YEAR, *IDS).distinct()


def _dedupe_module(name: str, module: DataFrame) -> DataFrame:
    """Pack numeric columns and deduplicate, keeping the copy count and lowest ``row_no`` if any."""
    string_columns = text_columns(module, module.columns)
    scalar_columns = [
        column for column in module.columns if column in IDS or column in string_columns
    ]
    metadata_columns = [column for column in (ROW, COPIES) if column in module.columns]
    grouped = pack(module, scalar_columns + metadata_columns, f"_{name}").groupBy(
        *scalar_columns, f"_{name}"
    )
    first_row = [F.min(ROW).alias(ROW)] if ROW in metadata_columns else []
    return grouped.agg(sum_copies(module).alias(COPIES), *first_row)


def _with_hot_key_probe(step: Side) -> Side:
    """Configure hot key detection from the skew of a module's own joins, to avoid recomputing it.

    If those joins split no keys, each key's rows already fit in one task. If only the base file had
    hot keys, its records are probed; selecting distinct rows lets Spark prune the joins. A hot key
    in a secondary file causes fan-out, so only then is the full module output sampled.
    """
    skew = get_join_skew(step.frame)
    if skew == Skew.BASE and ROW in step.frame.columns:
        return replace(step, probe=step.frame.select(ROW, *step.keys).distinct())
    return replace(step, balanced=skew == Skew.NONE)


def join_modules(modules: Mapping[str, DataFrame], codebook: DataFrame) -> DataFrame:
    """Join and decode the modules, returning each combination of matches with its ``n_copies``."""
    steps = build_join_steps(modules)

    def prepare_side(name: str) -> Side:
        def dedupe(df: DataFrame) -> DataFrame:
            return _dedupe_module(name, df.drop(ROW))

        if name in SINGLE_FILE_JOINS:
            return replace(steps[name], collapse=dedupe)
        return replace(
            _with_hot_key_probe(steps[name]), frame=dedupe(steps[name].frame)
        )

    births = _dedupe_module("births", modules["births"]).withColumnRenamed(
        ROW, BIRTH_ROW
    )
    joined, labels = run_concurrently(
        births.sparkSession,
        [
            lambda: join_sides(
                births, [prepare_side(name) for name in JOIN_ORDER], birth_keys(modules)
            ),
            lambda: Lookup(codebook, QUESTIONS.values()),
        ],
    )
    return decode(
        pack(joined, [*LEADING_COLUMNS, COPIES], OTHER_VALUES), labels, QUESTIONS
    )


def link_births(
    modules: Mapping[str, DataFrame], codebook: DataFrame, counts: Counts = None
) -> DataFrame:
    """Link the births of every year in ``modules``.

    IDs, labels, location and weight are columns; all other answers are packed in ``other_values``.
    Within a year, rows that differ only in their IDs or area code are duplicates, and the first
    one is kept. ``counts`` receives the row counts before and after deduplication.
    """
    return dedupe_within_years(join_modules(modules, codebook), counts)


def dedupe_within_years(
    joined: DataFrame, counts: Counts = None, stored: bool = False
) -> DataFrame:
    """Deduplicate births within each year, ignoring IDs and area code.

    Set ``stored`` if the input is read from files, so only candidate duplicates are shuffled.
    """
    dedupe = dedupe_stored if stored else dedupe_ignoring
    ignored_columns = [BIRTH_ROW, *IDS, "ubigeo"]
    order_by = [BIRTH_ROW, nulls_last("ubigeo")]
    return observe_dedup_counts(dedupe(joined, ignored_columns, order_by), counts)


def link_survey(survey: Survey, counts: Counts = None) -> DataFrame:
    """Run :func:`link_births` directly on the survey files."""
    return link_births(read_linked_modules(survey), survey.codebook(), counts)


def union_years(linked_years: Iterable[DataFrame]) -> DataFrame:
    """Union separately linked years, filling columns missing from a year with nulls."""
    return pack(union_all(map(unpack, linked_years)), LEADING_COLUMNS, OTHER_VALUES)
