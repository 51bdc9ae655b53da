import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from natalink.functions.answers import has_option, extract_household_id, yes_flag
from natalink.functions.cells import (
    CELL_CLASSES,
    MISSING_TOKENS,
    CellType,
    any_unparseable,
    classify_cells,
    literal_sql,
    parse_cell,
)
from natalink.functions.geo import great_circle_km, to_province_code
from natalink.functions.ordering import (
    fraction_sort_key,
    nulls_last,
    descending_text_sort_key,
)
from natalink.functions.outcome import apply_threshold, is_low_weight, risk_tier
from natalink.operators.bounded import create_local_dataframe
from tests.surveys import EDGE_CASE_CELLS

# Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
WHITESPACE = re.sub(r"[\S\x1c-\x1f]", "", "".join(map(chr, range(0x3001))))


def evaluate(spark, schema, rows, column):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_dataframe(spark, rows, schema).select(column).collect()
    ]


def read_by_hand(cell):
    text = (cell or "").strip(WHITESPACE)
    if not text or text in MISSING_TOKENS:
        return None, None, None, "missing"
    if re.fullmatch(r"[+-]?[0-9]{1,15}(\.0*)?", text):
        return text, int(text.split(".")[0]), float(text), "integer"
    if re.fullmatch(
        r"[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?", text
    ):
        return text, None, float(text), "decimal"
    return text, None, None, "text"


CHARACTERS = "0019.+-eE:/x\x1c\N{ZERO WIDTH SPACE}" + WHITESPACE[:9]
TOKEN_STRATEGY = st.sampled_from([*CHARACTERS, "NA", "123456"])


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TOKEN_STRATEGY, max_size=5).map("".join), min_size=100, max_size=200
    )
)
def test_cell_parsing_matches_reference_implementation(spark, generated_cells):
    cells = [
        *generated_cells,
        *EDGE_CASE_CELLS,
        *MISSING_TOKENS,
        *(f"{space}7{space}" for space in WHITESPACE),
    ]
    parsed_col = F.struct(
        *(parse_cell("c", cell_type) for cell_type in CellType),
        classify_cells("array(c)")[0],
    )
    rows = evaluate(spark, "c string", cells, parsed_col)
    actual = [(*row[:3], CELL_CLASSES[row[3]]) for row in rows]
    assert actual == list(map(read_by_hand, cells))


def test_long_cell_is_not_truncated(spark):
    text = "a" + " \n" * 50_000 + "z"
    assert evaluate(
        spark, "c string", [f" {text} "], parse_cell("c", CellType.TEXT)
    ) == [text]


def test_negative_zero_is_normalized(spark):
    (zero,) = evaluate(spark, "c string", ["-0.0"], parse_cell("c", CellType.DECIMAL))
    assert math.copysign(1, zero) == 1


def test_any_unparseable_ignores_missing_cells(spark):
    rows = [("1", None), ("NA", " "), (None, "s/d"), ("1.5", "2")]
    unparseable = any_unparseable("ab", CellType.INTEGER)
    assert evaluate(spark, "a string, b string", rows, unparseable) == [
        False,
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("value", ["it's \\ ${env:HOME} ñ", "", -7, 1e-300, 0.1])
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal_sql(value)).first()[0] == value


def test_derives_keys_and_flags(spark):
    woman_ids = ["000100201  2", "123", None]
    area_codes = ["150132", "010101", "7", None]
    assert evaluate(spark, "c string", woman_ids, extract_household_id("c")) == [
        "000100201",
        "123",
        None,
    ]
    assert evaluate(spark, "c string", area_codes, to_province_code("c")) == [
        "150100",
        "010100",
        "00",
        None,
    ]
    assert evaluate(spark, "c string", ["AK", "k", "", None], has_option("c", "K")) == [
        1,
        0,
        0,
        0,
    ]
    assert evaluate(spark, "c long", [1, 2, 8, None], yes_flag("c")) == [1, 0, 0, 0]


def test_great_circle_distance(spark):
    expected = {
        (0, 0, 0, 1): 111.195084,
        (0, 0, 0, 180): 20015.115070,
        (-12, -77, -13.5, -72): 567.313058,
        (0, 720, 0, -359): 111.195084,
        (-9.1, -77.3, -9.1, -77.3): 0,
        (91, 0, 0, 0): None,
        (0, None, 0, 0): None,
        (math.nan, 0, 0, 0): None,
        (0, math.inf, 0, 0): None,
    }
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, schema, expected, great_circle_km(*"abcd"))
    assert actual == pytest.approx(list(expected.values()), abs=1e-6)


def test_low_weight_threshold_depends_on_sex(spark):
    rows = [
        (1, 2499),
        (1, 2500),
        (2, 2399),
        (2, 2400),
        (None, 2450),
        (1, 9996),
        (1, None),
    ]
    actual = evaluate(
        spark, "sex long, grams double", rows, is_low_weight("grams", "sex")
    )
    assert actual == [1, 0, 1, 0, 0, 0, None]


def test_scores_map_to_risk_tiers_and_predictions(spark):
    scores = [0.49, 0.5, 0.75, 0.76, math.nan, None, 1.1]
    expected_tiers = ["low", "medium", "medium", "high", None, None, None]
    assert evaluate(spark, "p double", scores, risk_tier("p")) == expected_tiers
    expected_predictions = [0, 1, 1, 1, None, None, None]
    assert (
        evaluate(spark, "p double", scores, apply_threshold("p", 0.5))
        == expected_predictions
    )


def test_sort_keys(spark):
    years = ["2023", "2024", "202", "", "20240", "ñ", chr(0x1F600), chr(0xFFFD)]
    keys = evaluate(spark, "y string", years, descending_text_sort_key("y"))
    assert [year for _, year in sorted(zip(keys, years))] == sorted(years, reverse=True)
    assert evaluate(spark, "x long", [3, None, 2], F.min(nulls_last("x"))["value"]) == [
        2
    ]


def test_fraction_sort_key_is_exact_beyond_double_precision(spark):
    large_int = 10**17
    pairs = [
        (large_int, large_int + 1),
        (large_int - 1, large_int),
        (1, 3),
        (large_int, 3 * large_int),
        (0, 5),
        (7, 7),
    ]
    keys = evaluate(spark, "a long, b long", pairs, fraction_sort_key("a", "b"))
    fractions = [Fraction(*pair) for pair in pairs]
    assert list(map(sorted(keys).index, keys)) == list(
        map(sorted(fractions).index, fractions)
    )
