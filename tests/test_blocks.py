import pickle

import numpy as np
import pyarrow as pa
import pytest

from natalink.models import blocks


def test_core_count_affects_task_count_but_not_block_count():
    plans = [blocks._plan_partitions(1_800_000, cores) for cores in (1, 2, 12, 100)]
    assert plans == [(14, 2), (14, 2), (14, 7), (14, 14)]


@pytest.mark.parametrize("rows_per_count, counts", [(1000, 20), (100, 40)])
def test_value_counts_are_aggregated_across_batches(
    monkeypatch, rows_per_count, counts
):
    monkeypatch.setattr(blocks, "ROWS_PER_COUNT", rows_per_count)
    features = [[float(value)] for value in range(20)]
    batch = pa.record_batch({"cohort": np.arange(20) % 2, "features": features})
    value_counts = pa.Table.from_batches(blocks._count_values(iter([batch] * 10)))
    assert len(value_counts) == counts
    totals = (
        value_counts.group_by(["cohort", "value"])
        .aggregate([("rows", "sum")])
        .sort_by("value")
    )
    assert totals.to_pylist() == [
        dict(cohort=n % 2, value=n, rows_sum=10) for n in range(20)
    ]


@pytest.mark.parametrize(
    "widths, shared_bytes", [([2] * 16, 2), ([255, 1, 64, 3, 5, 9, 2], 4)]
)
def test_low_cardinality_features_are_packed_when_serialized(widths, shared_bytes):
    rng, num_rows = np.random.default_rng(0), 10_001
    bins = rng.integers(np.array(widths)[:, None], size=(len(widths), num_rows)).astype(
        np.uint8
    )
    block = blocks.Block(
        1, 2, bins, bins[0] > 0, np.arange(num_rows, dtype=np.uint64), (3, 4)
    )
    serialized = pickle.dumps(block)
    assert (
        len(serialized) // num_rows
        == shared_bytes + block.labels.itemsize + block.ids.itemsize
    )
    restored = pickle.loads(serialized)
    assert restored.bins.dtype == np.uint8 and all(map(np.array_equal, restored, block))
