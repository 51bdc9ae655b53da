"""Track where record linkage drops or duplicates births.

Every step joins on a key from the birth record, so a birth's row count after a step is the product
of its match counts up to that step. Counting matches per join key therefore traces all ten joins
at once, without materializing their results.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.names import BIRTH, BIRTH_IDENTITY, BIRTH_ROW, ROW, WOMAN, YEAR
from natalink.operators.dedupe import sum_copies
from natalink.operators.joins import Side, join_sides
from natalink.plans.linkage import (
    JOIN_ORDER,
    LINKED_MODULES,
    RELATION,
    birth_keys,
    link_births,
    build_join_steps,
    read_linked_modules,
)
from natalink.plans.master import LOCATION_COLUMNS, dedupe_across_years, join_provinces
from natalink.plans.modules import read_modules
from natalink.runtime.scratch import materialize
from natalink.sources.survey import Survey

OPTIONAL_JOINS = ("child", "head", "spouse", "dwelling")
REQUIRED_JOINS = (
    "women",
    "prenatal",
    "child_health",
    "autonomy",
    "violence",
    "programs",
)
FILTERS = ("dedupe_year", "dedupe_all", "province")
STAGES = ("births", *OPTIONAL_JOINS, *REQUIRED_JOINS, *FILTERS)


def trace_births(survey: Survey) -> DataFrame:
    """Return one row per birth roster record, with a count for each stage.

    Join stages report the number of matches; filter stages report the number of remaining rows.
    """
    # Match counts depend only on the join keys, so avoid parsing or shuffling other survey columns.
    modules = read_modules(
        survey.only_answers([RELATION]), LINKED_MODULES, collapse=True
    )
    steps = build_join_steps(modules)

    def count_by_key(df: DataFrame, keys, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(sum_copies(df).alias(name))

    match_counts = [
        Side(
            count_by_key(steps[name].frame, steps[name].keys, name),
            steps[name].keys,
            reduced=True,
        )
        for name in JOIN_ORDER
    ]
    births = modules["births"].withColumnRenamed(ROW, BIRTH_ROW)
    trace = join_sides(
        count_by_key(births, BIRTH_IDENTITY, "births"),
        match_counts,
        birth_keys(modules),
    )

    linked = materialize(
        link_births(read_linked_modules(survey), survey.codebook()), "linked"
    )
    deduplicated = materialize(
        dedupe_across_years(linked, stored=True).select(BIRTH_ROW, *LOCATION_COLUMNS),
        "kept",
    )
    with_provinces = join_provinces(deduplicated, survey.provinces())
    for name, stage_df in zip(
        FILTERS, (linked, deduplicated, with_provinces), strict=True
    ):
        trace = trace.join(count_by_key(stage_df, [BIRTH_ROW], name), BIRTH_ROW, "left")
    return trace.select(*BIRTH_IDENTITY, *STAGES).fillna(0, STAGES)


def linkage_attrition(trace: DataFrame) -> DataFrame:
    """Count the remaining rows and births per year and stage of :func:`trace_births`."""
    factors = [
        "births",
        *(f"greatest({name}, 1)" for name in OPTIONAL_JOINS),
        *REQUIRED_JOINS,
    ]
    count_exprs = [
        *accumulate(factors, lambda acc, factor: f"{acc} * {factor}"),
        *FILTERS,
    ]
    stage_counts = trace.selectExpr(
        YEAR, f"posexplode(array({', '.join(count_exprs)})) AS (place, rows)"
    )
    totals = stage_counts.groupBy(YEAR, "place").agg(
        F.expr("sum(bigint(rows)) AS n_rows"), F.expr("count_if(rows > 0) AS n_births")
    )
    stage = F.lit(list(STAGES))[F.col("place")].alias("stage")
    return totals.select(
        YEAR, F.expr("place + 1 AS stage_no"), stage, "n_rows", "n_births"
    )


def unlinked_births(trace: DataFrame) -> DataFrame:
    """Return the births missing from the master table, each with the stage that dropped it."""
    stage_cases = " ".join(
        f"WHEN {name} = 0 THEN '{name}'" for name in REQUIRED_JOINS + FILTERS
    )
    dropped = trace.filter(F.col(STAGES[-1]) == 0)
    return dropped.selectExpr(
        BIRTH_ROW, YEAR, WOMAN, BIRTH, f"CASE {stage_cases} END AS stage"
    )
