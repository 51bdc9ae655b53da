"""Write each survey file to Parquet with a schema inferred separately for each year."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from natalink.functions.cells import CellType, literal_sql
from natalink.names import ROW, YEAR
from natalink.operators.bounded import collect_bounded, create_local_dataframe
from natalink.operators.columns import union_all
from natalink.plans.audits import SOURCE_FILE, infer_column_types
from natalink.runtime.files import Files
from natalink.runtime.session import run_concurrently
from natalink.sources.layouts import LAYOUTS, Layout
from natalink.sources.survey import Survey, read_fields

_LIST_COLUMN_KINDS = {
    "integer_values": CellType.INTEGER,
    "decimal_values": CellType.DECIMAL,
    "text_values": CellType.TEXT,
}


def store_with_inferred_types(
    survey: Survey, output_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> dict[tuple[str, str], DataFrame]:
    """Write a ``<FILE>_<year>`` table for each non-empty file to the new directory ``output_dir``.

    Each column gets the narrowest type that fits all its values for that year, so casts are
    lossless and only missing values are null. Returns the written tables keyed by file and year.
    """
    column_types = defaultdict(dict)
    for row in collect_bounded(
        infer_column_types(survey, layouts), "columns of all years"
    ):
        column_types[row[SOURCE_FILE], row[YEAR]][row["column_name"]] = CellType(
            row["inferred_type"]
        )
    layouts_by_name = {layout.name: layout for layout in layouts}

    def format_table_name(name: str, year: str) -> str:
        return f"{name}_{quote(year, safe='')}"

    def write_table(staging_dir: str, name: str, year: str) -> DataFrame:
        layout = layouts_by_name[name]
        fields = [
            replace(f, name=f.raw, kind=column_types[name, year][f.raw])
            for f in layout.fields
        ]
        raw_df = survey.cells(layout, required=False).filter(
            f"{YEAR} = {literal_sql(year)}"
        )
        typed_df = read_fields(raw_df, fields, keep=[ROW])
        typed_df.write.parquet(f"{staging_dir}/{format_table_name(name, year)}")
        return typed_df

    if not column_types:
        return {}
    with Files(survey.spark).staged(output_dir) as staging_dir:
        typed_dfs = run_concurrently(
            survey.spark,
            (partial(write_table, staging_dir, *key) for key in column_types),
        )
    return {
        key: survey.spark.read.schema(df.schema).parquet(
            f"{output_dir}/{format_table_name(*key)}"
        )
        for key, df in zip(column_types, typed_dfs)
    }


def values_by_type(
    spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Union the tables, packing each row's values into one array per type in column name order."""

    def pack_by_type(name: str, year: str, df: DataFrame) -> DataFrame:
        dtypes = sorted(df.drop(ROW).dtypes)

        def format_column_list(cell_type: CellType) -> str:
            return ", ".join(
                column for column, dtype in dtypes if dtype == cell_type.value
            )

        array_exprs = (
            f"CAST(array({format_column_list(t)}) AS array<{t.value}>) AS {n}"
            for n, t in _LIST_COLUMN_KINDS.items()
        )
        source_exprs = (
            f"{literal_sql(name)} AS {SOURCE_FILE}",
            ROW,
            f"{literal_sql(year)} AS {YEAR}",
        )
        return df.selectExpr(*source_exprs, *array_exprs)

    array_ddl = ", ".join(
        f"{name} array<{cell_type.value}>"
        for name, cell_type in _LIST_COLUMN_KINDS.items()
    )
    empty_df = create_local_dataframe(
        spark, [], f"{SOURCE_FILE} string, {ROW} bigint, {YEAR} string, {array_ddl}"
    )
    return union_all(
        [empty_df, *(pack_by_type(*key, df) for key, df in tables.items())]
    )
