"""Tests that key columns follow the standard parsing rules and support whole-stage codegen."""

from natalink.functions.cells import CellType
from natalink.names import BIRTH, WOMAN
from natalink.sources.layouts import Field
from natalink.sources.survey import read_fields
from tests.support import assert_same_rows, frame

KEYS = Field("CASEID", WOMAN, CellType.TEXT), Field("BIDX", BIRTH, CellType.INTEGER)


def test_keys_are_cleaned_and_cast(spark):
    # The dirty values are synthetic.
    expected = [
        ("   0012  3", "0012  3", None),
        (" 12 ", "12", 12),
        ("7", "7", 7),
        ("\t1\n", "1", 1),
        ("1a2", "1a2", None),
        ("2.0", "2.0", 2),
        (" NA", None, None),
        (" ", None, None),
        ("", None, None),
        (None, None, None),
    ]
    raw_df = frame(
        spark,
        [[row[0]] * 3 for row in expected],
        "c string, caseid string, bidx string",
    )
    assert_same_rows(read_fields(raw_df, KEYS, keep=["c"]), expected)


def test_key_filter_uses_whole_stage_codegen(spark, capsys):
    raw_df = spark.range(3).selectExpr("string(id) AS caseid", "string(id) AS bidx")
    read_fields(raw_df, KEYS).filter(
        f"{WOMAN} IS NOT NULL AND {BIRTH} IS NOT NULL"
    ).explain()
    plan = capsys.readouterr().out
    assert "*(1) Filter" in plan and "lambdafunction" not in plan
