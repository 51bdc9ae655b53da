"""Tests that packed arrays are null-filled and reordered by expressions that support codegen."""

import re

import pytest

from natalink.operators.packing import fill_packed, assemble_array, pack
from natalink.runtime.scratch import checkpoint
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def rows(spark):
    """Return three packed rows. The last is unmatched in the left join, so its array is null."""
    values_df = frame(
        spark, [(0, 1, 2.5), (1, None, None)], "id long, a long, b double"
    )
    return checkpoint(
        spark.range(3).join(pack(values_df, ["id"], "values"), "id", "left")
    )


def test_assemble_array_avoids_interpreted_array_copy(rows, capsys):
    assembled_df = rows.select(assemble_array(rows, ["b", "id", "a"]))
    assembled_df.explain()
    assert not re.search(r"concat|lambda \w+#\d+\[", capsys.readouterr().out)
    assert_same_rows(
        assembled_df, [([2.5, 0, 1],), ([None, 1, None],), ([None, 2, None],)]
    )


def test_assemble_array_expands_null_array_to_full_length(rows):
    assembled_df = rows.select(assemble_array(rows, ["a", "b"]))
    assert_same_rows(assembled_df, [([1, 2.5],), ([None, None],), ([None, None],)])


def test_fill_packed_avoids_interpreted_zip_with(rows, capsys):
    filled_df = rows.select(fill_packed(rows, "values", {"b": 9.0}))
    filled_df.explain()
    assert "zip_with" not in capsys.readouterr().out
    assert_same_rows(filled_df, [([1, 2.5],), ([None, 9.0],), (None,)])
