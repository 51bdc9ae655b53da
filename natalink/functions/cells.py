"""Parse raw string cells as cleaned text, integers or decimals.

Cells are validated before casting, so malformed values never incur the cost of an exception. Most
cells are plain digits, a blank or a space-padded id and take a fast path; only the rest need a regex.
Expressions are built as SQL strings, which are far cheaper to send to the JVM than a tree of
``Column`` calls.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers that spreadsheets and statistics packages write to CSV files.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

PADDING = r"\p{IsWhite_Space}*+"
_TOKENS = "|".join(map(re.escape, MISSING_TOKENS))
_TEXT_PATTERN = rf"(?s)^{PADDING}(?!(?:{_TOKENS}){PADDING}\z)(.*\P{{IsWhite_Space}})"
_DIGITS = "'0123456789'"
_INTEGER_PATTERN = rf"^{PADDING}([+-]?[0-9]{{1,15}})(?:\.0*+)?{PADDING}\z"
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]{1,15}(?:\.[0-9]*+)?|\.[0-9]++)"
_DECIMAL_PATTERN = (
    rf"^{PADDING}({_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]{{1,2}})?){PADDING}\z"
)


class CellType(Enum):
    """Target type for parsing a cell; each value is the resulting Spark SQL type."""

    TEXT = "string"
    INTEGER = "bigint"
    DECIMAL = "double"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal_sql(value: str | int | float) -> str:
    """Render a value as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"double('{value!r}')" if isinstance(value, float) else f"{value}L"


_PATTERNS = {
    CellType.TEXT: _TEXT_PATTERN,
    CellType.INTEGER: _INTEGER_PATTERN,
    CellType.DECIMAL: _DECIMAL_PATTERN,
}


def _capture_sql(cell: str, kind: CellType) -> str:
    return f"get(regexp_extract_all({cell}, r'{_PATTERNS[kind]}', 1), 0)"


def _is_digits_sql(cell: str) -> str:
    return f"{cell} >= '0' AND octet_length({cell}) <= 15 AND btrim({cell}, {_DIGITS}) = ''"


def _is_id_sql(cell: str) -> str:
    """Build a predicate for valid UTF-8 text that starts and ends with a digit after ``ltrim``.

    Such text needs no further trimming and cannot be a missing-value marker.
    """
    starts_with_digit = f"ltrim({cell}) >= '0' AND ltrim({cell}) < ':'"
    return f"{starts_with_digit} AND contains({_DIGITS}, substring({cell}, -1)) AND is_valid_utf8({cell})"


def _build_parse_sql(cell: str, kind: CellType, fallback_sql: str) -> str:
    """Build SQL to parse a cell, using the regex in ``fallback_sql`` if no fast path applies."""
    fast_path = f"{_is_digits_sql(cell)} THEN {cell}"
    if kind is CellType.TEXT:
        fast_path = f"{_is_id_sql(cell)} THEN ltrim({cell})"
    cast_sql = f"CAST(CASE WHEN {fast_path} WHEN {cell} <> ' ' THEN {fallback_sql} END AS {kind.value})"
    # Adding zero normalizes -0.0 to 0.0.
    return f"{cast_sql} + 0D" if kind is CellType.DECIMAL else cast_sql


_PARSE_SQL_BY_TYPE = {
    kind: _build_parse_sql("cell", kind, _capture_sql("cell", kind))
    for kind in CellType
}
CELL_CLASSES = ("missing", "integer", "decimal", "text")
_CELL_CLASS_SQL = f"""CASE
    WHEN {_is_digits_sql("cell")} OR cell RLIKE r'{_INTEGER_PATTERN}' THEN {CELL_CLASSES.index("integer")}
    WHEN cell IS NULL OR cell NOT RLIKE r'{_TEXT_PATTERN}' THEN {CELL_CLASSES.index("missing")}
    WHEN cell RLIKE r'{_DECIMAL_PATTERN}' THEN {CELL_CLASSES.index("decimal")}
    ELSE {CELL_CLASSES.index("text")}
END"""


def _transform_cells_sql(columns: Iterable[str], expression: str) -> str:
    return f"transform(array({', '.join(map(quoted, columns))}), cell -> {expression})"


def read_key_sql(column: str, kind: CellType) -> str:
    """Build :func:`parse_cell` SQL without a lambda, so filters on it compile into the scan stage."""
    return _build_parse_sql(quoted(column), kind, _capture_sql(quoted(column), kind))


def read_answer_sql(column: str, kind: CellType) -> str:
    """Build :func:`parse_cell` SQL for wide projections; only the regex fallback is interpreted.

    Wrapping the regex in a lambda makes Spark generate a small method per column. Without it,
    whole-stage codegen puts all columns in one method that is too large for the JVM to compile.
    """
    return _build_parse_sql(
        quoted(column),
        kind,
        f"{_transform_cells_sql([column], _capture_sql('cell', kind))}[0]",
    )


def parse_array_sql(cells_sql: str, kind: CellType) -> str:
    """Build SQL that applies :func:`parse_cell` to each element of an array of raw cells."""
    return f"transform({cells_sql}, cell -> {_PARSE_SQL_BY_TYPE[kind]})"


def normalize_array_sql(cells_sql: str, kinds_sql: str) -> str:
    """Build SQL that parses each cell as its corresponding type and returns canonical strings."""
    cases = (
        f"WHEN '{kind.value}' THEN string({parse_sql})"
        for kind, parse_sql in _PARSE_SQL_BY_TYPE.items()
    )
    return f"zip_with({cells_sql}, {kinds_sql}, (cell, kind) -> CASE kind {' '.join(cases)} END)"


def parse_cell(column: str, kind: CellType) -> Column:
    """Trim a cell and parse it as ``kind``, returning null if it is missing or unparseable."""
    return F.expr(read_answer_sql(column, kind))


def any_unparseable(columns: Iterable[str], kind: CellType) -> Column:
    """Check whether any column has a non-missing value that cannot be parsed as ``kind``."""
    is_unparseable = (
        f"({_PARSE_SQL_BY_TYPE[kind]}) IS NULL AND cell RLIKE r'{_TEXT_PATTERN}'"
    )
    return F.expr(
        f"array_contains({_transform_cells_sql(columns, is_unparseable)}, true) IS TRUE"
    )


def classify_cells(cells_sql: str) -> Column:
    """Map each raw cell in an array to the index of its first match in ``CELL_CLASSES``."""
    return F.expr(f"transform({cells_sql}, cell -> {_CELL_CLASS_SQL})")
