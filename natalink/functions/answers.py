"""Keys and flags derived from survey answers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalink.functions.cells import quoted

HOUSEHOLD_ID_LENGTH = 9
YES = 1


def extract_household_id(woman_id_col: str) -> Column:
    """Extract the household id prefix from a woman's id."""
    return F.substring(woman_id_col, 1, HOUSEHOLD_ID_LENGTH)


def has_option(answer_col: str, option: str) -> Column:
    """Return 1 if a multi-select answer contains ``option`` (case-sensitive); 0 if not or if null."""
    return F.when(F.col(answer_col).contains(option), 1).otherwise(0)


def yes_flag(answer_col: str) -> Column:
    """Return 1 for the ``YES`` code and 0 for any other value, including null."""
    return F.expr(f"CAST({quoted(answer_col)} <=> {YES} AS INT)")
