"""Create a Spark session and run independent jobs on it concurrently."""

from __future__ import annotations

import ctypes
import gc
import io
import platform
import threading
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from natalink.runtime.files import Files
from natalink.runtime.scratch import scratch_path

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

# Limits on the freed memory a worker retains between tasks, and their glibc mallopt parameter IDs.
MAX_SPARE_BYTES = 128 << 20
MAX_REUSED_ARRAY_BYTES = 32 << 20
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Record linkage chains joins on one key; splitting skewed partitions pays off even mid-chain.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Record linkage alone generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_shipping_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults; spark-submit sets ``master`` if omitted."""
    builder = SparkSession.builder.appName("natalink")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent jobs concurrently in the caller's job group; return results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@cache
def prepare_worker_for_short_tasks() -> None:
    """Reduce a Python worker's GC and allocation overhead between training iterations.

    Garbage collection over pandas and Arrow objects takes longer than an iteration. By default,
    glibc also returns freed arrays to the OS, causing page faults when they are reallocated.
    """
    gc.freeze()
    if platform.libc_ver()[0] == "glibc":
        mallopt = ctypes.CDLL(None).mallopt
        mallopt(_M_MMAP_THRESHOLD, MAX_REUSED_ARRAY_BYTES)
        mallopt(_M_TRIM_THRESHOLD, MAX_SPARE_BYTES)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        # A package imported from an archive has already been distributed by spark-submit.
        if package_dir.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source_file in package_dir.rglob("*.py"):
                    relative_path = source_file.relative_to(
                        package_dir.parent
                    ).as_posix()
                    archive.writestr(relative_path, source_file.read_bytes())
            files = Files(spark)
            path = f"{scratch_path(spark, package_dir.name)}.zip"
            files.write_bytes(path, buffer.getvalue())
            spark.sparkContext.addPyFile(files.uri(path))
        _shipped_contexts.add(spark.sparkContext)
