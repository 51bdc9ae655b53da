"""Tests for answer parsing: columns are parsed independently, and clean values skip the regex."""

from natalink.functions.cells import CellType
from natalink.sources.layouts import Field
from natalink.sources.survey import read_fields
from tests.support import assert_same_rows, frame


def test_clean_and_dirty_cells_follow_same_parsing_rules(spark):
    # The dirty values are synthetic.
    expected = [
        ("7", "7", 7, 7.0),
        ("007", "007", 7, 7.0),
        ("  12", "12", 12, 12.0),
        ("12 ", "12", 12, 12.0),
        ("-3", "-3", -3, -3.0),
        ("2.0", "2.0", 2, 2.0),
        ("2.5", "2.5", None, 2.5),
        ("1e2", "1e2", None, 100.0),
        ("1 2", "1 2", None, None),
        ("9" * 15, "9" * 15, 10**15 - 1, 1e15 - 1),
        ("9" * 16, "9" * 16, None, None),
        ("1\x01", "1\x01", None, None),
        ("٣", "٣", None, None),
        ("x", "x", None, None),
        *((cell, None, None, None) for cell in ("1.#IND", "NA", "  ", " ", "", None)),
    ]
    raw_df = frame(spark, [row[:1] for row in expected], "c string")
    fields = [Field("C", f"as_{cell_type.value}", cell_type) for cell_type in CellType]
    assert_same_rows(read_fields(raw_df, fields, keep=["c"]), expected)


def test_unused_answer_column_is_pruned(spark, tmp_path, capsys):
    path = str(tmp_path / "cells")
    frame(spark, [("1", "2")], "a string, b string").write.parquet(path)
    fields = Field("A", "used", CellType.INTEGER), Field(
        "B", "unused", CellType.INTEGER
    )
    read_fields(spark.read.parquet(path), fields).select("used").explain()
    assert "ReadSchema: struct<a:string>" in capsys.readouterr().out
