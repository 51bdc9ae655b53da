"""Impute nulls and encode text as integers, using rules that are fitted once and can be saved."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natalink.functions.cells import literal_sql, quoted
from natalink.functions.ordering import descending_text_sort_key
from natalink.names import ROW
from natalink.operators.bounded import create_local_dataframe
from natalink.operators.columns import text_columns
from natalink.operators.lookup import Lookup
from natalink.operators.packing import fill_packed, packed_columns, require_values
from natalink.operators.profile import profile, unpivot_values
from natalink.operators.running import running_totals
from natalink.runtime.files import Files
from natalink.runtime.scratch import checkpoint
from natalink.runtime.session import run_concurrently

YES_NO_CODES = {"si": 1, "sí": 1, "1": 1, "no": 0, "0": 0}
EMPTY_TEXT_FILL = "0"
VOCABULARY_SCHEMA = "column_name string, category string, n_records bigint, first_row bigint, rule string, code int"


@dataclass
class Preparation:
    """Fitted fill values for all columns and a lowercase category vocabulary for text columns."""

    number_fills: dict[str, float]
    text_fills: dict[str, str]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        position: str = ROW,
        latest_first: str | None = None,
    ) -> Preparation:
        """Fit on all rows of ``df``; ``columns`` may name members of a packed column.

        A category's first occurrence is the row with its lowest ``position``. If ``latest_first``
        names a column, such as the year, rows are ordered by that column first, descending.
        """
        text_cols = text_columns(df, columns)
        numeric_cols = [name for name in columns if name not in text_cols]
        number_fills, (text_fills, vocabulary) = run_concurrently(
            df.sparkSession,
            [
                lambda: _fit_numeric_columns(df, numeric_cols),
                lambda: _fit_text_columns(df, text_cols, position, latest_first),
            ],
        )
        return cls(number_fills, text_fills, vocabulary)

    def only(self, columns: Sequence[str]) -> Preparation:
        """Return a copy restricted to the given columns."""
        number_fills = {
            name: fill for name, fill in self.number_fills.items() if name in columns
        }
        text_fills = {
            name: fill for name, fill in self.text_fills.items() if name in columns
        }
        return Preparation(number_fills, text_fills, self.vocabulary)

    def transform(self, df: DataFrame, unseen_count: str | None = None) -> DataFrame:
        """Impute and encode the fitted columns, leaving all others unchanged.

        Out-of-vocabulary categories get the code of the column's fill value. ``unseen_count``
        names an optional output column that counts them per row.
        """
        require_values(df, [*self.number_fills, *self.text_fills])
        lookup_keys = {
            f"_code_{name}": (
                name,
                F.expr(f"lower(coalesce({quoted(name)}, {literal_sql(fill)}))"),
            )
            for name, fill in self.text_fills.items()
        }
        encoded = self._codes.add(df, lookup_keys) if lookup_keys else df
        packed = packed_columns(df)

        def transform_column(name: str):
            if name in packed:
                return fill_packed(df, name, self.number_fills)
            if name in self.number_fills:
                filled_sql = (
                    f"coalesce({quoted(name)}, {literal_sql(self.number_fills[name])})"
                )
            elif name in self.text_fills:
                filled_sql = f"coalesce({quoted(f'_code_{name}')}, {self._fill_codes.get(name, 0)})"
            else:
                return F.expr(quoted(name))
            return F.expr(f"{filled_sql} AS {quoted(name)}")

        columns = [transform_column(name) for name in df.columns]
        if unseen_count:
            unseen_flags = (
                f"int({quoted(code_col)} IS NULL)" for code_col in lookup_keys
            )
            columns.append(F.expr(" + ".join(["0", *unseen_flags])).alias(unseen_count))
        return encoded.select(*columns)

    def save(self, path: str) -> None:
        files = Files(self.vocabulary.sparkSession)
        fill_values = {"numbers": self.number_fills, "texts": self.text_fills}
        with files.staged(path) as staging:
            self.vocabulary.write.parquet(f"{staging}/vocabulary")
            files.write_bytes(
                f"{staging}/fills.json", json.dumps(fill_values, indent=1).encode()
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        fill_values = json.loads(Files(spark).read_bytes(f"{path}/fills.json"))
        vocabulary = spark.read.schema(VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
        return cls(fill_values["numbers"], fill_values["texts"], vocabulary)

    @cached_property
    def _codes(self) -> Lookup:
        return Lookup(
            self.vocabulary.select("column_name", "category", "code"), self.text_fills
        )

    @cached_property
    def _fill_codes(self) -> dict[str, int]:
        fill_rows = self.vocabulary.filter(
            f"category = lower({_lookup_by_column_sql(self.text_fills)})"
        )
        return dict(fill_rows.select("column_name", "code").collect())


def _lookup_by_column_sql(values: dict[str, str]) -> str:
    """Return a SQL CASE expression that looks up each row's ``column_name`` in ``values``."""
    cases = (
        f"WHEN {literal_sql(name)} THEN {literal_sql(v)}" for name, v in values.items()
    )
    return f"CASE column_name {' '.join(cases)} END"


def _fit_numeric_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    if not columns:
        return {}
    statistics = profile(unpivot_values(df, columns), ["place"])
    fill_values = dict(statistics.select("place", "fill_value").collect())
    return {name: fill_values.get(index, 0.0) for index, name in enumerate(columns)}


def _fit_text_columns(
    df: DataFrame, columns: Sequence[str], position: str, latest_first: str | None
) -> tuple[dict[str, str], DataFrame]:
    """Return each column's case-sensitive mode (smallest value on ties) and the vocabulary."""
    if not columns:
        return {}, create_local_dataframe(df.sparkSession, [], VOCABULARY_SCHEMA)
    period = F.col(latest_first) if latest_first else F.lit("")
    unpivoted = df.unpivot(
        [period.alias("era"), position], columns, "column_name", "spelling"
    )
    value_counts = checkpoint(
        unpivoted.groupBy("column_name", "spelling", "era").agg(
            F.count("*").alias("n"), F.min(position).alias("row")
        )
    )
    modes = (
        value_counts.filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(F.sum("n").alias("n"))
        .groupBy("column_name")
        .agg(F.expr("min_by(spelling, struct(-n, spelling))"))
    )
    fill_values = dict.fromkeys(columns, EMPTY_TEXT_FILL) | dict(modes.collect())
    category = F.expr(
        f"lower(coalesce(spelling, {_lookup_by_column_sql(fill_values)})) AS category"
    )
    categories = value_counts.groupBy("column_name", category).agg(
        F.sum("n").alias("n_records"),
        F.min(F.struct(descending_text_sort_key("era").alias("era"), "row")).alias(
            "first_seen"
        ),
    )
    return fill_values, checkpoint(_assign_codes(categories))


def _assign_codes(categories: DataFrame) -> DataFrame:
    """Assign category codes using the first encoding rule that applies to each column.

    Use ``yes_no`` if all categories mean yes or no; ``two_level`` if there are exactly two, with
    the first seen encoded as 0; otherwise ``ordinal``, the zero-based rank in code-point order.
    """
    yes_no_map = (
        f"map({', '.join(f'{word!r}, {code}' for word, code in YES_NO_CODES.items())})"
    )
    rule_sql = f"""CASE
        WHEN every(map_contains_key({yes_no_map}, category)) THEN 'yes_no'
        WHEN count(*) = 2 THEN 'two_level'
        ELSE 'ordinal'
    END"""
    encoding_rules = categories.groupBy("column_name").agg(
        F.expr(f"{rule_sql} AS rule"),
        F.expr("min_by(category, struct(first_seen, category)) AS first_category"),
    )
    code_sql = f"""CASE rule
        WHEN 'yes_no' THEN {yes_no_map}[category]
        WHEN 'two_level' THEN int(category <> first_category)
        ELSE int(running_one - 1)
    END"""
    unit_counts = categories.withColumn("one", F.lit(1))
    ranked = running_totals(unit_counts, ["column_name"], ["category"], ["one"])
    return ranked.join(F.broadcast(encoding_rules), "column_name").selectExpr(
        "column_name",
        "category",
        "n_records",
        "first_seen.row AS first_row",
        "rule",
        f"{code_sql} AS code",
    )
