"""Map keys to values from a table of dictionaries, choosing the strategy by dictionary size."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natalink.functions.cells import CellType, literal_sql, quoted, parse_cell
from natalink.operators.columns import text_columns
from natalink.operators.joins import Side, join_sides

MAX_INLINE_ENTRIES = 64
MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ENTRY = 48


class Lookup:
    """Named dictionaries, given as a table of (dictionary, key, value) with unique keys.

    Small dictionaries are inlined as map literals, medium ones use a broadcast join, and large
    ones use a shuffle join with hot keys salted.
    """

    def __init__(self, table: DataFrame, dictionaries: Iterable[str]):
        table = table.toDF("dictionary", "key", "value")
        self._table = table.filter(F.col("dictionary").isin(sorted(set(dictionaries))))
        row_number = F.row_number().over(
            Window.partitionBy("dictionary").orderBy("key")
        )
        first_entries = self._table.withColumn("place", row_number).filter(
            f"place <= {MAX_INLINE_ENTRIES + 1}"
        )
        self._first_entries: dict[str, dict] = defaultdict(dict)
        for dictionary, key, value, _ in first_entries.collect():
            self._first_entries[dictionary][key] = value

    def add(self, df: DataFrame, wanted: Mapping[str, tuple[str, Column]]) -> DataFrame:
        """Add a column per entry of ``{new name: (dictionary, key)}``. Unknown keys map to null."""
        inline_lookups = {}
        for name, (dictionary, key) in wanted.items():
            if self._is_tiny(dictionary):
                inline_lookups[name] = F.try_element_at(
                    self._map_literal(dictionary), key
                )
            else:
                df = self._join(df.withColumn("_key", key), dictionary, name).drop(
                    "_key"
                )
        return df.withColumns(inline_lookups) if inline_lookups else df

    def _is_tiny(self, dictionary: str) -> bool:
        return len(self._first_entries[dictionary]) <= MAX_INLINE_ENTRIES

    def _entries(self, dictionary: str) -> DataFrame:
        return self._table.filter(F.col("dictionary") == dictionary).select(
            "key", "value"
        )

    def _map_literal(self, dictionary: str) -> Column:
        _, key_type, value_type = (dtype for _, dtype in self._table.dtypes)
        pairs = self._first_entries[dictionary].items()
        items = ", ".join(literal_sql(item) for pair in pairs for item in pair)
        return F.expr(f"CAST(map({items}) AS MAP<{key_type}, {value_type}>)")

    def _join(self, df: DataFrame, dictionary: str, name: str) -> DataFrame:
        entries = self._entries(dictionary).toDF("_key", name)
        entry_bytes = (
            F.octet_length(F.concat_ws("", *entries.columns)) + _BYTES_PER_ENTRY
        )
        if entries.agg(F.sum(entry_bytes)).first()[0] <= MAX_BROADCAST_BYTES:
            return df.join(F.broadcast(entries), "_key", "left")
        return join_sides(df, [Side(entries, ["_key"], reduced=True)])


def decode(df: DataFrame, codebook: Lookup, questions: Mapping[str, str]) -> DataFrame:
    """Replace codes with their labels for each ``{column: question}`` entry.

    String columns are parsed as integers for the lookup. Values without a label are kept as
    strings, and nulls stay null.
    """
    string_cols = text_columns(df, questions)
    lookups = {
        f"_label_{name}": (
            question,
            parse_cell(name, CellType.INTEGER) if name in string_cols else df[name],
        )
        for name, question in questions.items()
    }
    labelled = codebook.add(df, lookups)
    decode_template = "coalesce(`_label_{0}`, CAST(`{0}` AS STRING)) AS `{0}`"
    return labelled.selectExpr(
        *(
            decode_template.format(name) if name in questions else quoted(name)
            for name in df.columns
        )
    )
