"""Common interface for survey sources backed by CSV files or landed tables."""

from __future__ import annotations

import copy
import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import partial
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from natalink.functions.cells import read_answer_sql, read_key_sql
from natalink.names import IDS, ROW, YEAR
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.columns import union_all
from natalink.runtime.session import run_concurrently
from natalink.sources.layouts import LINE_LAYOUTS, Field, Layout
from natalink.sources.lines import LINES_SCHEMA, HeaderPositions, split_all_lines

log = logging.getLogger(__name__)


class SurveyFileError(Exception):
    """Raised when a required file or one of its columns is missing."""


def read_fields(
    raw_df: DataFrame, fields: Iterable[Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Clean, cast and rename raw columns, passing the ``keep`` columns through unchanged.

    Each column is parsed independently, so filters and jobs only evaluate the columns they use.
    """

    def parse_field_sql(field: Field) -> str:
        build_sql = read_key_sql if field.name in IDS else read_answer_sql
        return f"{build_sql(field.raw, field.kind)} AS {field.name}"

    return raw_df.selectExpr(*keep, *map(parse_field_sql, fields))


class Survey(ABC):
    """A source of survey files for a set of years, plus the province lookup and the codebook.

    A required file that cannot be loaded raises :class:`SurveyFileError`. An optional one is
    logged, listed in ``skipped`` and treated as empty, so output schemas remain stable.
    """

    # Layouts that this source stores as raw CSV lines.
    line_layouts: Sequence[Layout] = LINE_LAYOUTS

    def __init__(self, spark: SparkSession, years: Iterable[str] | None):
        self.spark = spark
        self._years = None if years is None else sorted(set(map(str, years)))
        self._answers: frozenset[str] | None = None
        self.skipped: list[str] = []
        self._opened: dict[Hashable, Any] = {}
        self._opening: dict[Hashable, threading.Lock] = {}

    @abstractmethod
    def years(self) -> list[str]:
        """Return the survey years in ascending order."""

    @abstractmethod
    def check(self, layout: Layout, required: bool = True) -> None:
        """Validate that the file and its columns exist, without reading any records."""

    @abstractmethod
    def cells(self, layout: Layout, required: bool = True) -> DataFrame:
        """Return ``row_no``, ``anio`` and the file's unparsed columns under their raw names."""

    @abstractmethod
    def lines(self) -> DataFrame:
        """Return all data lines for ``line_layouts``, including invalid ones."""

    @abstractmethod
    def require_any(self, layouts: Sequence[Layout]) -> None:
        """Raise unless every year has at least one of the files."""

    @abstractmethod
    def provinces(self) -> DataFrame:
        """Return the province lookup table with typed columns."""

    @abstractmethod
    def codebook(self) -> DataFrame:
        """Return ``question``, ``code`` and ``label``, with one row per question and code."""

    def report_gaps(self, layouts: Sequence[Layout]) -> None:
        """Report years with missing files, unless :meth:`check` already detects them."""

    def known_places(self, layouts: Sequence[Layout]) -> HeaderPositions | None:
        """Return header positions if all are known without reading records, otherwise None."""
        return None

    def only(self, years: Iterable[str]) -> Self:
        """Return a copy of this source filtered to the given years."""
        filtered = copy.copy(self)
        filtered._years = sorted(set(map(str, years)))
        return filtered

    def only_answers(self, columns: Iterable[str]) -> Self:
        """Return a copy whose :meth:`records` selects only IDs and the given answer columns."""
        projected = copy.copy(self)
        projected._answers = frozenset(columns)
        return projected

    def records(
        self,
        layout: Layout,
        columns: Iterable[str] | None = None,
        required: bool = True,
    ) -> DataFrame:
        """Return ``row_no``, ``anio`` and the given typed columns (default: all) by output name."""
        fields = layout.fields if columns is None else map(layout.field, columns)
        if self._answers is not None:
            fields = [
                field
                for field in fields
                if field.name in IDS or field.name in self._answers
            ]
        return read_fields(self.cells(layout, required), fields, keep=(ROW, YEAR))

    def cell_lists(self, layouts: Sequence[Layout]) -> DataFrame:
        """Return ``row_no``, ``anio``, ``source_file`` and a raw ``cells`` array for the files.

        All files are treated as optional. Those stored as raw lines share a single scan.
        """

        def read_from_lines() -> DataFrame:
            for layout in line_layouts:
                self.check(layout, required=False)
            lines_df = (
                self.lines()
                if self._has_lines()
                else create_local_dataframe(self.spark, [], LINES_SCHEMA)
            )
            return split_all_lines(
                lines_df, line_layouts, self.known_places(line_layouts)
            )

        def read_from_columns(layout: Layout) -> DataFrame:
            raw_columns = ", ".join(field.raw for field in layout.fields)
            return self.cells(layout, required=False).selectExpr(
                ROW,
                YEAR,
                f"'{layout.name}' AS source_file",
                f"array({raw_columns}) AS cells",
            )

        line_layouts = [layout for layout in layouts if layout in self.line_layouts]
        readers = [
            partial(read_from_columns, layout)
            for layout in layouts
            if layout not in line_layouts
        ]
        if line_layouts:
            readers.append(read_from_lines)
        return union_all(run_concurrently(self.spark, readers))

    def _has_lines(self) -> bool:
        return True

    def _open_once(self, key: Hashable, loader: Callable[[], Any]) -> Any:
        """Load and cache the value for ``key``.

        Survey modules are read concurrently, so a per-key lock prevents opening a shared file twice.
        """
        with self._opening.setdefault(key, threading.Lock()):
            if key not in self._opened:
                self._opened[key] = loader()
            return self._opened[key]

    def _report(self, message: str, required: bool) -> None:
        if required:
            raise SurveyFileError(message)
        if message not in self.skipped:
            self.skipped.append(message)
            log.warning("%s; going on without it", message)

    def _no_cells(self, layout: Layout) -> DataFrame:
        columns_ddl = ", ".join(f"{field.raw} string" for field in layout.fields)
        return create_local_dataframe(
            self.spark, [], f"{ROW} bigint, {YEAR} string, {columns_ddl}"
        )
