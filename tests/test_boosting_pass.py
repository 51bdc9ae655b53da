"""Tests that a boosting pass allocates little new memory."""

import platform
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pytest

import natalink
from natalink.models import boosting

SECOND_TASK_PAGE_FAULTS_SCRIPT = """
import resource
from natalink.runtime.session import prepare_worker_for_short_tasks

def task():
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    arrays = [bytearray(b"x") * (2 << 20) for _ in range(30)]
    return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

prepare_worker_for_short_tasks()
print(task(), task())
"""


@pytest.mark.parametrize("share", [0, 0.6, 1])
def test_row_sampling_uses_less_memory_than_id_array(share):
    ids = np.random.default_rng(0).integers(2**64, size=200_001, dtype=np.uint64)
    keys = np.random.default_rng([7, 1, 3]).integers(2**64, size=3, dtype=np.uint64) | 1
    hashes = (ids ^ keys[0]) * keys[1]

    tracemalloc.start()
    actual, (_, peak_bytes) = (
        boosting._is_sampled(ids, share, 7, 3),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()

    assert np.array_equal(
        actual, (hashes ^ (hashes >> 32)) * keys[2] >> 32 < round(share * 2**32)
    )
    assert peak_bytes < ids.nbytes / 2


def test_worker_reuses_memory_between_tasks_on_glibc():
    command = [sys.executable, "-c", SECOND_TASK_PAGE_FAULTS_SCRIPT]
    output = subprocess.check_output(
        command, cwd=Path(natalink.__file__).parents[1], timeout=120
    )
    first_task_faults, second_task_faults = map(int, output.split())
    assert (
        second_task_faults < first_task_faults / 10 or platform.libc_ver()[0] != "glibc"
    )
