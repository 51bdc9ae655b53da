"""Data quality audits of the raw files: column profiles and issues that would distort linkage."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import (
    CELL_CLASSES,
    CellType,
    classify_cells,
    normalize_array_sql,
)
from natalink.names import BIRTH, HOUSEHOLD, HOUSEHOLD_KEY, YEAR
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.columns import columns_except, union_all
from natalink.operators.profile import approximate_profile, profile, unpivot_values
from natalink.plans.births import birth_ids
from natalink.plans.linkage import HEAD, QUESTIONS, SPOUSE
from natalink.runtime.session import run_concurrently
from natalink.sources.layouts import CELL_LAYOUTS, LAYOUTS, RECH1, Layout
from natalink.sources.survey import Survey

SOURCE_FILE = "source_file"


def infer_column_types(
    survey: Survey, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count cells by class and infer the narrowest data type per year, file and column.

    Columns declared as text remain strings, so IDs keep their leading zeros. Blank cells never
    cause a column to be inferred as a string.
    """
    records = survey.cell_lists(layouts).select(
        YEAR, _file_index(layouts), classify_cells("cells").alias("classes")
    )
    # Most records share a few class patterns, so aggregate before exploding.
    patterns = records.groupBy(YEAR, "file_no", "classes").count()
    cells = patterns.select("*", F.posexplode("classes").alias("place", "class"))
    counts = cells.groupBy(YEAR, "file_no", "place").agg(
        *(
            F.expr(f"sum(IF(class = {code}, count, 0)) AS n_{name}")
            for code, name in enumerate(CELL_CLASSES)
        )
    )
    columns = [
        (file_no, position, layout.name, field.raw, field.kind is CellType.TEXT)
        for file_no, layout in enumerate(layouts)
        for position, field in enumerate(layout.fields)
    ]
    inferred_type_sql = """CASE
        WHEN is_text OR n_text > 0 THEN 'string'
        WHEN n_decimal > 0 OR n_integer = 0 THEN 'double'
        ELSE 'bigint'
    END AS inferred_type"""
    return _attach_column_names(counts, columns, ", is_text boolean").selectExpr(
        YEAR,
        SOURCE_FILE,
        "column_name",
        *(f"n_{name}" for name in CELL_CLASSES),
        inferred_type_sql,
    )


def duplicate_key_report(
    survey: Survey, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count null-key records, duplicate keys and conflicting keys per year and keyed file.

    Records are compared by a 64-bit hash, so only keys and hashes are shuffled.
    """
    keyed_layouts = [layout for layout in layouts if layout.key]

    def per_file_sql(build_sql: Callable[[Layout], str]) -> str:
        return f"array({', '.join(map(build_sql, keyed_layouts))})[file_no]"

    def cell_types_sql(layout: Layout) -> str:
        return f"array({', '.join(repr(field.kind.value) for field in layout.fields)})"

    def key_part_sql(index: int) -> str:
        return f"spelled[{per_file_sql(lambda layout: str(layout.names.index(layout.key[index])))}]"

    records = survey.cell_lists(keyed_layouts).select(
        YEAR, "cells", _file_index(keyed_layouts)
    )
    normalized = records.withColumn(
        "spelled", F.expr(normalize_array_sql("cells", per_file_sql(cell_types_sql)))
    )
    hashed = normalized.selectExpr(
        YEAR,
        "file_no",
        f"{key_part_sql(0)} AS owner",
        f"IF({per_file_sql(lambda layout: str(len(layout.key)))} > 1, {key_part_sql(-1)}, '') AS part",
        # xxhash64 skips nulls, so replace them with a sentinel that no cell can contain.
        "xxhash64(transform(spelled, value -> coalesce(value, ''))) AS version",
    )
    key_stats = hashed.groupBy(YEAR, "file_no", "owner", "part").agg(
        F.expr("count(*) AS records"),
        F.expr("min(version) <> max(version) AS conflicts"),
    )
    has_key = "owner IS NOT NULL AND part IS NOT NULL"
    file_name = F.lit([layout.name for layout in keyed_layouts])[F.col("file_no")]
    return key_stats.groupBy(YEAR, file_name.alias(SOURCE_FILE)).agg(
        F.expr("sum(records) AS n_records"),
        F.expr(f"sum(IF({has_key}, 0, records)) AS n_null_key"),
        F.expr(f"count_if({has_key}) AS n_keys"),
        F.expr(f"count_if({has_key} AND records > 1) AS n_repeated"),
        F.expr(f"count_if({has_key} AND conflicts) AS n_conflicting"),
    )


def household_role_audit(survey: Survey) -> DataFrame:
    """Report households with no head, multiple heads or multiple spouses.

    Households without a head lose their births; multiple heads or spouses cause join fan-out.
    """
    roster = survey.records(RECH1, [HOUSEHOLD, "parentesco_jefe_hogar"])
    households = (
        roster.dropna(subset=HOUSEHOLD)
        .groupBy(*HOUSEHOLD_KEY)
        .agg(
            F.expr("count(*) AS n_members"),
            F.expr(f"count_if(parentesco_jefe_hogar = {HEAD}) AS n_heads"),
            F.expr(f"count_if(parentesco_jefe_hogar = {SPOUSE}) AS n_spouses"),
        )
    )
    birth_counts = (
        birth_ids(survey).groupBy(*HOUSEHOLD_KEY).agg(F.expr("count(*) AS n_births"))
    )
    anomalies = households.filter("n_heads <> 1 OR n_spouses > 1")
    return anomalies.join(birth_counts, list(HOUSEHOLD_KEY), "left").fillna(
        {"n_births": 0}
    )


def unknown_codes(survey: Survey) -> DataFrame:
    """Report codes missing from the codebook and their share of answers per year and question."""
    coded_fields = {
        layout: fields
        for layout in LAYOUTS
        if (
            fields := [
                field for field in layout.fields if field.raw in QUESTIONS.values()
            ]
        )
    }

    def read_codes(layout: Layout) -> DataFrame:
        records = survey.records(
            layout, [field.name for field in coded_fields[layout]], required=False
        )
        codes = [F.col(field.name).alias(field.raw) for field in coded_fields[layout]]
        return records.unpivot(YEAR, codes, "question", "code").filter(
            "code IS NOT NULL"
        )

    counts = (
        _union_files(survey, list(coded_fields), read_codes)
        .groupBy(YEAR, "question", "code")
        .count()
    )
    totals = counts.groupBy(YEAR, "question").agg(F.sum("count").alias("total"))
    unlabelled = counts.join(survey.codebook(), ["question", "code"], "left_anti")
    return unlabelled.join(totals, [YEAR, "question"]).selectExpr(
        YEAR, "question", "code", "count AS n_records", "count / total AS share"
    )


def column_profile(
    survey: Survey, layouts: Sequence[Layout] = CELL_LAYOUTS
) -> DataFrame:
    """Compute exact counts, mode, median and imputation value per numeric column across years."""
    return _profile_answers(survey, layouts, profile)


def approx_column_profile(
    survey: Survey, layouts: Sequence[Layout] = CELL_LAYOUTS
) -> DataFrame:
    """Compute approximate distinct counts and quartiles per numeric column across years."""
    return _profile_answers(survey, layouts, approximate_profile)


def _profile_answers(
    survey: Survey, layouts: Sequence[Layout], summarize: Callable
) -> DataFrame:
    def numeric_columns(layout: Layout) -> list[str]:
        return [
            f.name
            for f in layout.fields
            if f.kind is not CellType.TEXT and f.name != BIRTH
        ]

    def read_values(layout: Layout) -> DataFrame:
        names = numeric_columns(layout)
        return unpivot_values(survey.records(layout, names, required=False), names)

    layouts = [layout for layout in layouts if numeric_columns(layout)]
    columns = [
        (file_no, position, layout.name, name)
        for file_no, layout in enumerate(layouts)
        for position, name in enumerate(numeric_columns(layout))
    ]
    stats = summarize(_union_files(survey, layouts, read_values), ["file_no", "place"])
    stat_columns = columns_except(stats, ["file_no", "place"])
    return _attach_column_names(stats, columns).select(
        SOURCE_FILE, "column_name", *stat_columns
    )


def _file_index(layouts: Sequence[Layout]) -> Column:
    position = F.array_position(
        F.lit([layout.name for layout in layouts]), F.col(SOURCE_FILE)
    )
    return (position - 1).cast("int").alias("file_no")


def _union_files(
    survey: Survey, layouts: Sequence[Layout], read: Callable
) -> DataFrame:
    """Apply ``read`` to each file and union the results, adding the file index as ``file_no``."""
    dfs = run_concurrently(survey.spark, (partial(read, layout) for layout in layouts))
    return union_all(
        df.selectExpr("*", f"{index} AS file_no") for index, df in enumerate(dfs)
    )


def _attach_column_names(
    stats: DataFrame, columns: list[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Join file and column names after aggregation, so that grouping uses small integer keys."""
    schema = (
        f"file_no int, place int, {SOURCE_FILE} string, column_name string{extra_ddl}"
    )
    name_lookup = create_local_dataframe(stats.sparkSession, columns, schema)
    return stats.join(F.broadcast(name_lookup), ["file_no", "place"])
