"""Read survey records from landed Parquet tables, where all survey fields are raw strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.names import ROW, YEAR
from natalink.operators.bounded import collect_bounded
from natalink.operators.columns import union_all
from natalink.runtime.files import Files
from natalink.sources.layouts import LINES_TABLE, PROVINCE_FIELDS, RECORD_TABLES, Layout
from natalink.sources.lines import (
    HeaderPositions,
    resolve_header_positions,
    split_lines,
)
from natalink.sources.survey import Survey, SurveyFileError, read_fields


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def distinct_years(*dfs: DataFrame) -> list[str]:
    """Return the distinct survey years across the DataFrames, in ascending order."""
    years_df = union_all(df.select(YEAR) for df in dfs).distinct()
    return sorted(row[YEAR] for row in collect_bounded(years_df, "survey years"))


class SurveyTables(Survey):
    """A survey source backed by a directory of ``<table>.parquet`` tables.

    Tables that combine several survey files have a ``source_file`` column.
    """

    def __init__(
        self, spark: SparkSession, folder: str, years: Iterable[str] | None = None
    ):
        super().__init__(spark, years)
        self.folder = str(folder)
        self._files = Files(spark)

    def table(self, name: str) -> DataFrame:
        """Read a table as stored, filtering record tables to this source's years."""
        path = table_path(self.folder, name)

        def read_table() -> DataFrame:
            if not self._files.exists(path):
                raise SurveyFileError(f"{path} is absent")
            return self.spark.read.parquet(path)

        df = self._open_once(name, read_table)
        if self._years is not None and name in RECORD_TABLES:
            df = df.filter(F.col(YEAR).isin(self._years))
        return df

    def years(self) -> list[str]:
        if self._years is not None:
            return self._years
        existing_tables = (
            t for t in RECORD_TABLES if self._files.exists(table_path(self.folder, t))
        )
        dfs = [self.table(name) for name in existing_tables]
        if not dfs:
            raise SurveyFileError(f"{self.folder} holds no survey table")
        return distinct_years(*dfs)

    def check(self, layout: Layout, required: bool = True) -> None:
        if error := self._problem(layout):
            self._report(error, required)

    def cells(self, layout: Layout, required: bool = True) -> DataFrame:
        if error := self._problem(layout):
            self._report(error, required)
            return self._no_cells(layout)
        df = self.table(layout.table)
        if layout.arrives_as_lines:
            return split_lines(df, layout, self._places(df, layout))
        stored_columns = df.columns
        if "source_file" in stored_columns:
            df = df.filter(F.col("source_file") == layout.name)
        column_exprs = (
            (
                field.raw
                if field.raw in stored_columns
                else f"CAST(NULL AS STRING) AS {field.raw}"
            )
            for field in layout.fields
        )
        return df.selectExpr(ROW, YEAR, *column_exprs)

    def lines(self) -> DataFrame:
        return self.table(LINES_TABLE)

    def require_any(self, layouts: Sequence[Layout]) -> None:
        errors = [self._problem(layout) for layout in layouts]
        if all(errors):
            raise SurveyFileError("; ".join(errors))

    def report_gaps(self, layouts: Sequence[Layout]) -> None:
        """Warn about files that have no records for a year.

        Missing and empty files are indistinguishable in a table, so gaps never fail the job.
        """
        layouts = [layout for layout in layouts if not self._problem(layout)]

        def select_file_years(layout: Layout) -> DataFrame:
            df = self.table(layout.table)
            file_name = (
                F.col("source_file")
                if "source_file" in df.columns
                else F.lit(layout.name)
            )
            return df.select(file_name.alias("source_file"), YEAR)

        if layout_by_table := {layout.table: layout for layout in layouts}:
            file_years_df = union_all(
                map(select_file_years, layout_by_table.values())
            ).distinct()
            file_years = set(collect_bounded(file_years_df, "files and years"))
            for year in self._years or sorted({year for _, year in file_years}):
                for layout in layouts:
                    if (layout.name, year) not in file_years:
                        self._report(
                            f"{layout.name} has no records of {year}", required=False
                        )

    def provinces(self) -> DataFrame:
        return read_fields(self.table("provinces"), PROVINCE_FIELDS)

    def codebook(self) -> DataFrame:
        return self.table("codebook").select("question", "code", "label")

    def _places(self, lines_df: DataFrame, layout: Layout) -> HeaderPositions | None:
        """Return cached header positions, or None for streams, where new headers may arrive."""
        if lines_df.isStreaming:
            return None
        years = None if self._years is None else tuple(self._years)
        return self._open_once(
            (layout.name, years), lambda: resolve_header_positions(lines_df, layout)
        )

    def _has_lines(self) -> bool:
        return self._files.exists(table_path(self.folder, LINES_TABLE))

    def _problem(self, layout: Layout) -> str | None:
        try:
            stored_columns = self.table(layout.table).columns
        except SurveyFileError as error:
            return f"{layout.name}: {error}"
        missing_columns = [
            field.header for field in layout.fields if field.raw not in stored_columns
        ]
        if missing_columns and not (layout.lenient or layout.arrives_as_lines):
            return f"{layout.name} in table {layout.table} lacks column {', '.join(missing_columns)}"
        return None
