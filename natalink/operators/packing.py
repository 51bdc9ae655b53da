"""Pack many numeric columns into one ``array<double>`` column with named members.

Spark generates code for every column at every join, sort and aggregate, and a hundred columns make
that code too large to run efficiently. A packed array is handled as a single value. The names and
types of its members are stored in the column metadata, which is preserved in Parquet. Integers are
exact up to 15 digits, the maximum allowed in a survey cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import literal_sql, quoted
from natalink.names import METADATA_COLUMNS

_MEMBERS_METADATA_KEY = "packed_members"


class _ValueRef(NamedTuple):
    column: str
    place: int | None
    sql_type: str

    def sql(self, sql_type: str) -> str:
        subscript = "" if self.place is None else f"[{self.place}]"
        return f"CAST({quoted(self.column)}{subscript} AS {sql_type})"


def _get_packed_members(df: DataFrame, column: str) -> list[list[str]]:
    return [
        member.rsplit(":", 1)
        for member in df.schema[column].metadata[_MEMBERS_METADATA_KEY]
    ]


def _values(df: DataFrame) -> dict[str, _ValueRef]:
    refs = {}
    for field in df.schema:
        if _MEMBERS_METADATA_KEY in field.metadata:
            for index, (name, sql_type) in enumerate(
                _get_packed_members(df, field.name)
            ):
                refs[name] = _ValueRef(field.name, index, sql_type)
        else:
            refs[field.name] = _ValueRef(
                field.name, None, field.dataType.simpleString()
            )
    return refs


def value_names(df: DataFrame) -> list[str]:
    """Return the names of all plain columns and packed members."""
    return list(_values(df))


def data_columns(df: DataFrame) -> list[str]:
    """Return :func:`value_names` without the metadata columns (row IDs, counts and splits)."""
    return [name for name in value_names(df) if name not in METADATA_COLUMNS]


def packed_columns(df: DataFrame) -> dict[str, list[str]]:
    """Map each packed column to its member names, in array order."""
    packed = (
        field.name for field in df.schema if _MEMBERS_METADATA_KEY in field.metadata
    )
    return {
        column: [name for name, _ in _get_packed_members(df, column)]
        for column in packed
    }


def require_values(df: DataFrame, names: Iterable[str]) -> None:
    refs = _values(df)
    if missing := [name for name in names if name not in refs]:
        raise ValueError(f"The input lacks column {', '.join(missing)}")


def assemble_array(df: DataFrame, names: Sequence[str]) -> Column:
    """Build an ``array<double>`` from the named plain columns or packed members."""
    require_values(df, names)
    refs = _values(df)
    member_exprs = [refs[name].sql("DOUBLE") for name in names]
    if all(refs[name].place is None for name in names):
        return F.expr(f"CAST(array({', '.join(member_exprs)}) AS ARRAY<DOUBLE>)")
    column = refs[names[0]].column
    if packed_columns(df).get(column) == list(names):
        # The array itself can be null after an outer join.
        return F.expr(
            f"coalesce({quoted(column)}, array_repeat(double(NULL), {len(names)}))"
        )
    return F.expr(_large_array_sql(member_exprs))


def _large_array_sql(member_exprs: Sequence[str]) -> str:
    """Return SQL for a large array of doubles whose generated code the JVM can still compile.

    Wrapping the first member in a lambda makes Spark generate several small methods. Otherwise,
    whole-stage codegen puts all members in one method that is too large to compile.
    """
    wrapped_first = [
        f"transform(array({expr}), x -> x)[0]" for expr in member_exprs[:1]
    ]
    return f"CAST(array({', '.join([*wrapped_first, *member_exprs[1:]])}) AS ARRAY<DOUBLE>)"


def pack_values(df: DataFrame, names: Sequence[str], into: str) -> Column:
    """Return the :func:`assemble_array` column with member names and types in its metadata."""
    array = assemble_array(df, names)
    refs = _values(df)
    return array.alias(
        into,
        metadata={_MEMBERS_METADATA_KEY: [f"{n}:{refs[n].sql_type}" for n in names]},
    )


def pack(
    df: DataFrame, keep: Sequence[str], into: str, drop: Iterable[str] = ()
) -> DataFrame:
    """Select ``keep`` as plain columns; pack the rest except ``drop`` as ``into`` in name order."""
    require_values(df, keep)
    refs = _values(df)
    plain_cols = (F.expr(_unpacked_column_sql(name, refs[name])) for name in keep)
    return df.select(
        *plain_cols, pack_values(df, sorted(set(refs) - set(keep) - set(drop)), into)
    )


def value_column(df: DataFrame, name: str) -> Column:
    """Return an expression for the named plain column or packed member."""
    require_values(df, [name])
    ref = _values(df)[name]
    return F.expr(ref.sql(ref.sql_type))


def unpack(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Select the named values (all by default) as plain columns with their original types."""
    require_values(df, names or ())
    refs = _values(df)
    return df.selectExpr(
        *(_unpacked_column_sql(name, refs[name]) for name in names or refs)
    )


def fill_packed(df: DataFrame, column: str, fill_values: dict[str, float]) -> Column:
    """Fill nulls in the given members of a packed column; those members become doubles."""
    members = _get_packed_members(df, column)
    array = quoted(column)
    defaults = (
        literal_sql(fill_values[name]) if name in fill_values else "NULL"
        for name, _ in members
    )
    member_exprs = [
        f"coalesce({array}[{index}], {fill})" for index, fill in enumerate(defaults)
    ]
    filled_sql = f"IF({array} IS NULL, NULL, {_large_array_sql(member_exprs)})"
    types = [
        f"{name}:{'double' if name in fill_values else sql_type}"
        for name, sql_type in members
    ]
    return F.expr(filled_sql).alias(column, metadata={_MEMBERS_METADATA_KEY: types})


def _unpacked_column_sql(name: str, ref: _ValueRef) -> str:
    if ref.place is None:
        return quoted(name)
    return f"{ref.sql(ref.sql_type)} AS {quoted(name)}"
