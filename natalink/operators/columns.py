"""Column selection and DataFrame union helpers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from natalink.functions.cells import quoted


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[str]:
    excluded = set(excluded)
    return [name for name in df.columns if name not in excluded]


def text_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    string_cols = {
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    }
    return [name for name in columns if name in string_cols]


def select_present(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing."""
    present = set(df.columns)
    return df.selectExpr(*(quoted(name) for name in columns if name in present))


def match_column_names(names: Iterable[str], patterns: Sequence[str]) -> list[str]:
    """Return the names that contain a match for any of the regular expressions."""
    return [
        name for name in names if any(re.search(pattern, name) for pattern in patterns)
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with each source DataFrame's name."""
    return union_all(
        df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
