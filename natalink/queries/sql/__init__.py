"""Reference implementations of the queries in plain DuckDB SQL over the landed tables.

The statements are written for clarity, not for scale: the tests run them on small data and compare
the results with the Spark queries. In a statement, ``{name}`` references another ``.sql`` file in
this package, ``{RECH0}`` the typed records of that survey file, and ``{RECH0_cells}`` its raw
values. The macros ``as_text(x)``, ``as_integer(x)`` and ``as_decimal(x)`` parse raw column ``x``.
"""

from __future__ import annotations

import re
from importlib import resources

from natalink.functions.cells import MISSING_TOKENS
from natalink.sources import layouts
from natalink.sources.layouts import LINE_LAYOUTS, PROVINCE_FIELDS, Field, Layout

_LAYOUTS_BY_NAME = {
    name: value for name, value in vars(layouts).items() if isinstance(value, Layout)
}
_SPACE = r"[\p{Z}\t-\r\x85]"
_TRIMMED = rf"regexp_replace(CELL, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_INTEGER = r"[+-]?[0-9]{1,15}(\.0*)?"
_DECIMAL = r"[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?"
_FIELD = '("([^"]|"")*"|[^",]*)'
_SQL_MACROS = {
    "as_text": f"CASE WHEN {_TRIMMED} NOT IN {MISSING_TOKENS + ('',)} THEN {_TRIMMED} END",
    "as_integer": f"""CASE WHEN regexp_full_match({_TRIMMED}, '{_INTEGER}')
        THEN TRY_CAST(split_part({_TRIMMED}, '.', 1) AS BIGINT) END""",
    "as_decimal": f"""CASE WHEN regexp_full_match({_TRIMMED}, '{_DECIMAL}')
        THEN TRY_CAST({_TRIMMED} AS DOUBLE) + 0 END""",
    "is_blank": f"coalesce({_TRIMMED} = '', true)",
    "csv_fields": f"""CASE WHEN regexp_full_match(CELL, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(CELL || ',', '{_FIELD},', 1)] END""",
}
_REFERENCE_PATTERN = re.compile(r"(?<!\\p)\{([A-Za-z]\w*)\}")


def load_statement(name: str) -> str:
    """Load a ``.sql`` file from this package as a self-contained statement."""
    return expand_references(f"SELECT * FROM {{{name}}}")


def expand_references(sql: str) -> str:
    """Recursively resolve the references in ``sql`` into CTEs and expand macros."""
    ctes: dict[str, str] = {}

    def resolve_reference(match: re.Match) -> str:
        name = match[1]
        if name not in ctes:
            ctes[name] = _REFERENCE_PATTERN.sub(resolve_reference, _read_sql_file(name))
        return f"of_{name}"

    body = _REFERENCE_PATTERN.sub(resolve_reference, sql)
    clauses = ",\n".join(
        f"of_{name} AS MATERIALIZED (\n{query}\n)" for name, query in ctes.items()
    )
    return re.sub(
        rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)",
        lambda match: f"({_SQL_MACROS[match[1]].replace('CELL', match[2])})",
        f"WITH {clauses}\n{body}",
    )


def _read_sql_file(name: str) -> str:
    if name in _LAYOUTS_BY_NAME:
        return f"SELECT row_no, anio, {_typed_columns_sql(_LAYOUTS_BY_NAME[name].fields)} FROM {{{name}_cells}}"
    if name.removesuffix("_cells") in _LAYOUTS_BY_NAME:
        return _cells(_LAYOUTS_BY_NAME[name.removesuffix("_cells")])
    if name == "province_list":
        return f"SELECT {_typed_columns_sql(PROVINCE_FIELDS)} FROM provinces"
    if name == "line_files":
        rows = (
            f"({f.name!r}, {f.lenient}, {[x.header for x in f.fields]})"
            for f in LINE_LAYOUTS
        )
        return f"SELECT * FROM (VALUES {', '.join(rows)}) AS t(source_file, lenient, wanted)"
    if name == "every_cell":
        return "\nUNION ALL\n".join(map(_unpivot_cells_sql, _LAYOUTS_BY_NAME))
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _typed_columns_sql(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"as_{f.kind.name.lower()}({f.raw}) AS {f.name}" for f in fields)


def _cells(layout: Layout) -> str:
    source_filter = f"WHERE source_file = {layout.name!r}"
    if not layout.arrives_as_lines:
        shares_table = (
            sum(other.table == layout.table for other in _LAYOUTS_BY_NAME.values()) > 1
        )
        return f"SELECT * FROM {layout.table} {source_filter if shares_table else ''}"
    column_template = "fields[list_position(names, {0.header!r})] AS {0.raw}"
    columns = ", ".join(map(column_template.format, layout.fields))
    return f"SELECT row_no, anio, names, {columns} FROM {{judged_lines}} {source_filter} AND NOT rejected"


def _unpivot_cells_sql(name: str) -> str:
    layout = _LAYOUTS_BY_NAME[name]
    structs = ", ".join(
        f"struct_pack(raw_name := {f.raw!r}, name := {f.name!r}, kind := {f.kind.value!r}, "
        f"in_key := {f.name in layout.key}, place := {index}, cell := {f.raw})"
        for index, f in enumerate(layout.fields)
    )
    return (
        f"SELECT {layout.name!r} AS source_file, {layout.arrives_as_lines} AS from_lines, "
        f"row_no, anio, unnest([{structs}], recursive := true) FROM {{{name}_cells}}"
    )
