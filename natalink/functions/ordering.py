"""Sort keys for expressing any ordering with a single ``min(struct(...))``.

Partial aggregation runs in each task before the shuffle, so an aggregate can find the first row of
a very large group that a window function would send to a single task. Structs only sort ascending
with nulls first; these keys provide the other orderings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natalink.functions.cells import quoted

_HEX_DIGITS = "0123456789ABCDEF"
_LIMB = f"{10**18}BD"


def descending_text_sort_key(column: str) -> Column:
    """Build a key for descending code point order. The trailing ``G`` sorts prefixes last."""
    inverted_hex = (
        f"translate(hex({quoted(column)}), '{_HEX_DIGITS}', '{_HEX_DIGITS[::-1]}')"
    )
    return F.expr(f"concat({inverted_hex}, 'G')")


def nulls_last(column: str) -> Column:
    return F.expr(
        f"named_struct('absent', {quoted(column)} IS NULL, 'value', {quoted(column)})"
    )


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build a sort key for a fraction in [0, 1] from two counts given as SQL expressions.

    Doubles lack the precision to distinguish close fractions of large counts. This key keeps 36
    decimal places, enough to distinguish any two unequal fractions with denominators below 10^18.
    """
    divisor = f"CAST({denominator} AS DECIMAL(19))"
    scaled = f"CAST({numerator} AS DECIMAL(18)) * {_LIMB}"
    remainder = f"CAST({scaled} % {divisor} AS DECIMAL(18)) * {_LIMB}"
    return F.expr(
        f"named_struct('high', {scaled} div {divisor}, 'low', {remainder} div {divisor})"
    )
