"""Tests that hot key detection avoids computing the full survey module where possible."""

import pytest

from natalink.operators.dedupe import collapse_copies
from natalink.operators.joins import Side, Skew, join_sides, get_join_skew
from natalink.plans.linkage import _with_hot_key_probe
from tests.support import assert_same_rows, frame


def join_module_records(spark, main_keys, secondary_keys):
    main_df = frame(spark, enumerate(main_keys), "row_no long, k string")
    secondary_df = frame(spark, enumerate(secondary_keys), "answer long, k string")
    return join_sides(main_df, [Side(secondary_df, ["k"], collapse=collapse_copies)])


@pytest.mark.parametrize(
    "main, further", [("xy", "xy"), (["x", *[None] * 9], [None] * 9)]
)
def test_module_without_hot_keys_is_not_resampled(
    spark, small_keys_are_hot, main, further
):
    assert _with_hot_key_probe(
        Side(join_module_records(spark, main, further), ["k"])
    ).balanced


def test_hot_key_probe_reads_only_main_file(spark, small_keys_are_hot, capsys):
    join_side = _with_hot_key_probe(
        Side(join_module_records(spark, "x" * 9, "xy"), ["k"])
    )
    join_side.probe.explain()
    assert not join_side.balanced and "answer" not in capsys.readouterr().out
    assert_same_rows(join_side.probe, enumerate("x" * 9))


def test_hot_key_fan_out_requires_sampling_full_module(spark, small_keys_are_hot):
    join_side = _with_hot_key_probe(
        Side(join_module_records(spark, "xy", "x" * 9), ["k"])
    )
    assert not join_side.balanced and join_side.probe is None
    assert get_join_skew(join_side.frame) == get_join_skew(spark.range(1)) == Skew.ANY
