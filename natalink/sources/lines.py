"""Parse and validate raw CSV lines, each stored with the header of its source file part.

A lines table has ``row_no``, ``anio``, ``source_file``, ``header`` and ``line``. A header or
line is well formed if each field either contains no double quotes or is fully quoted, with
embedded quotes doubled. Parsing depends only on the row itself, so it requires no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import PADDING, literal_sql
from natalink.names import ROW, YEAR
from natalink.sources.layouts import LINE_LAYOUTS, Layout

LINES_SCHEMA = (
    "row_no bigint, anio string, source_file string, header string, line string"
)
BYTE_ORDER_MARK = chr(0xFEFF)
# Files that exceed either limit fall back to parsing the header on every row.
MAX_KNOWN_HEADERS = 64
MAX_KNOWN_HEADER_BYTES = 1 << 14

# Maps layout and header to the 1-based position of each field, or 0 if the field is missing.
HeaderPositions = Mapping[Layout, Mapping[str, Sequence[int]]]

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = f"{_FIELD}(?:,{_FIELD})*+"
_WELL_FORMED = rf"^{_RECORD}\z"
_FIELD_CONTENT = f'"?((?<="){_QUOTED_TEXT}|[^",]*+)"?,'
_HEADER = f"IF(startswith(header, '{BYTE_ORDER_MARK}'), substring(header, 2), header)"
_CELL = (
    """IF(place > 0, replace(coalesce(get(fields, place - 1), ''), '""', '"'), NULL)"""
)
_LINE_IS_EMPTY = rf"(line IS NULL OR line RLIKE r'^{PADDING}\z')"


def _fields(text: str) -> str:
    """Build SQL to split a line into fields (null if malformed). Embedded quotes stay escaped."""
    return f"""CASE
        WHEN NOT contains({text}, '"') THEN split({text}, ',', -1)
        WHEN {text} RLIKE r'{_WELL_FORMED}'
            THEN regexp_extract_all(concat({text}, ','), r'{_FIELD_CONTENT}', 1)
    END"""


def field_count_sql(text: str) -> str:
    """Build SQL to count the fields in a line (null if malformed)."""
    return f"array_size({_fields(text)})"


def is_well_formed(line: str) -> bool:
    return bool(re.fullmatch(_RECORD, line))


def is_well_formed_header(header: str) -> bool:
    return is_well_formed(header.removeprefix(BYTE_ORDER_MARK))


def is_malformed_sql(text: str) -> str:
    return f"""contains({text}, '"') AND {text} NOT RLIKE r'{_WELL_FORMED}'"""


HEADER_FIELDS_SQL = field_count_sql(_HEADER)


def _header_names_sql(layout: Layout) -> str:
    characters, replacement = layout.respelling
    normalized_header = (
        f"translate({_HEADER}, '{characters}', '{replacement * len(characters)}')"
    )
    return _fields(normalized_header if characters else _HEADER)


def resolve_header_positions(
    lines_df: DataFrame, layout: Layout
) -> HeaderPositions | None:
    """Resolve field positions once for each distinct header of a file.

    Return None if there are too many headers, or if any is too long or is not valid UTF-8.
    """
    headers_df = (
        lines_df.filter(F.col("source_file") == layout.name).select("header").distinct()
    )
    can_inline = (
        f"is_valid_utf8(header) AND octet_length(header) <= {MAX_KNOWN_HEADER_BYTES}"
    )
    header_rows = (
        headers_df.selectExpr("header", f"{_header_names_sql(layout)} AS names")
        .filter("names IS NOT NULL")
        .selectExpr(
            f"IF({can_inline}, header, NULL)",
            _places(_expected_columns_sql(layout), "names"),
        )
        .take(MAX_KNOWN_HEADERS + 1)
    )
    positions = dict(header_rows)
    return (
        None
        if None in positions or len(positions) > MAX_KNOWN_HEADERS
        else {layout: positions}
    )


def split_lines(
    lines_df: DataFrame, layout: Layout, header_positions: HeaderPositions | None = None
) -> DataFrame:
    """Parse a file's loadable lines into raw columns, matched by header name.

    A value is null only if its column is missing from the header; short lines are padded with
    empty strings. Sources that have already read all their headers can pass ``header_positions``
    to avoid parsing the header on every row.
    """
    column_exprs = (
        f"cells[{index}] AS {field.raw}" for index, field in enumerate(layout.fields)
    )
    return split_all_lines(lines_df, [layout], header_positions).selectExpr(
        ROW, YEAR, *column_exprs
    )


def split_all_lines(
    lines_df: DataFrame,
    layouts: Sequence[Layout],
    header_positions: HeaderPositions | None = None,
) -> DataFrame:
    """Parse several files in one pass, like :func:`split_lines`, into a ``cells`` array column."""

    def per_file_expr(build_expr: Callable[[Layout], object]) -> object:
        return (
            _case_by_file_sql(layouts, build_expr)
            if len(layouts) > 1
            else build_expr(layouts[0])
        )

    if header_positions is None:
        header_sql = per_file_expr(_header_names_sql)
        positions_sql = _places(per_file_expr(_expected_columns_sql), "heading")
    else:
        header_sql = per_file_expr(
            lambda layout: _header_lookup_sql(header_positions[layout])
        )
        positions_sql = "heading"
    file_names = ", ".join(repr(layout.name) for layout in layouts)
    cells_sql = f"transform({positions_sql}, place -> {_CELL})"
    # A generator such as stack is evaluated once, so downstream filters do not recompute its output.
    return (
        lines_df.filter(f"source_file IN ({file_names}) AND NOT {_LINE_IS_EMPTY}")
        .selectExpr(
            "*", f"stack(1, {header_sql}, {_fields('line')}) AS (heading, fields)"
        )
        .filter("fields IS NOT NULL AND heading IS NOT NULL")
        .selectExpr(ROW, YEAR, "source_file", f"stack(1, {cells_sql}) AS cells")
        .filter(
            f"{per_file_expr(lambda layout: layout.lenient)} OR forall(cells, c -> c IS NOT NULL)"
        )
    )


def _header_lookup_sql(positions_by_header: Mapping[str, Sequence[int]]) -> str:
    entries = ", ".join(
        f"{literal_sql(header)}, {_array_sql(positions)}"
        for header, positions in positions_by_header.items()
    )
    return f"CAST(map({entries}) AS map<string, array<int>>)[header]"


def _expected_columns_sql(layout: Layout) -> str:
    return _array_sql(layout.respell(field.header) for field in layout.fields)


def _array_sql(values: Iterable[str | int]) -> str:
    return f"array({', '.join(map(repr, values))})"


def _places(wanted: str, names: str) -> str:
    return f"transform({wanted}, name -> CAST(array_position({names}, name) AS INT))"


def _case_by_file_sql(
    layouts: Sequence[Layout], build_expr: Callable[[Layout], object]
) -> str:
    """Build a CASE expression on ``source_file``.

    Files with the same expression share a branch, which keeps the generated code small.
    """
    files_by_expr = defaultdict(list)
    for layout in layouts:
        files_by_expr[build_expr(layout)].append(repr(layout.name))
    branches = (
        f"WHEN source_file IN ({', '.join(file_names)}) THEN {sql}"
        for sql, file_names in files_by_expr.items()
    )
    return f"CASE {' '.join(branches)} END"


def _with_header_status(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add ``names``, ``missing_columns`` and ``status`` for each row's file and header."""
    original_names_sql = _case_by_file_sql(
        layouts, lambda layout: _array_sql(field.header for field in layout.fields)
    )
    unmatched_sql = f"filter({original_names_sql}, (name, place) -> NOT array_contains(names, wanted[place]))"
    status_sql = f"""CASE
        WHEN wanted IS NULL THEN 'unknown_file'
        WHEN names IS NULL THEN 'malformed'
        WHEN size(missing_columns) = 0 THEN 'complete'
        WHEN {_case_by_file_sql(layouts, lambda layout: layout.lenient)} THEN 'partial'
        ELSE 'rejected'
    END"""
    names_sql = _case_by_file_sql(layouts, _header_names_sql)
    expected_sql = _case_by_file_sql(layouts, _expected_columns_sql)
    missing_sql = f"IF(names IS NULL, NULL, array_sort({unmatched_sql}))"
    return (
        df.selectExpr("*", f"{names_sql} AS names", f"{expected_sql} AS wanted")
        .selectExpr("*", f"{missing_sql} AS missing_columns")
        .selectExpr("*", f"{status_sql} AS status")
    )


def check_headers(
    lines_df: DataFrame, layouts: Sequence[Layout] = LINE_LAYOUTS
) -> DataFrame:
    """Return the line count, missing columns and status of each distinct header per file and year.

    The status is ``complete``, ``partial`` (missing columns in a lenient layout), ``rejected``
    (missing columns in a strict layout), ``malformed`` or ``unknown_file``.
    """
    headers_df = lines_df.groupBy(YEAR, "source_file", "header").agg(
        F.count("*").alias("n_lines")
    )
    return _with_header_status(headers_df, layouts).select(
        *headers_df.columns, "missing_columns", "status"
    )


def find_invalid_lines(
    lines_df: DataFrame, layouts: Sequence[Layout] = LINE_LAYOUTS
) -> DataFrame:
    """Return the lines that fail validation, with the reason.

    Lines with too few or too many fields still load; all others are flagged as ``rejected``.
    """
    passthrough_columns = [ROW, YEAR, "source_file", "header", "line"]
    reason_sql = f"""CASE
        WHEN status = 'unknown_file' THEN 'unknown_file'
        WHEN status = 'malformed' THEN 'bad_header'
        WHEN status = 'rejected' THEN 'missing_column'
        WHEN {_LINE_IS_EMPTY} THEN 'empty'
        WHEN surplus IS NULL THEN 'malformed'
        WHEN surplus < 0 THEN 'short'
        WHEN surplus > 0 THEN 'long'
    END"""
    return (
        _with_header_status(lines_df, layouts)
        .selectExpr(
            "*", f"array_size({_fields('line')}) - array_size(names) AS surplus"
        )
        .selectExpr(*passthrough_columns, f"stack(1, {reason_sql}) AS reason")
        .filter("reason IS NOT NULL")
        .selectExpr("*", "reason NOT IN ('short', 'long') AS rejected")
    )
