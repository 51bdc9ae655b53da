"""Write pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one, so each
task emits every candidate record in its byte range along with its successor's offset. Pointer
jumping, first within each range and then across ranges, finds the candidates reachable from the
start of the file. Only these are valid records. Payloads are never shuffled during reads.

Tasks open files through ``pyarrow.fs``, which supports mounted paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from natalink.llm import warc_records
from natalink.llm.frames import salted_join, column, map_batches, stored
from natalink.llm.text import SLICE_BYTES
from natalink.runtime.files import Files
from natalink.runtime.scratch import release_materialized
from natalink.runtime.session import ship_package

RANGE_BYTES = 32 << 20
_BUFFER_BYTES = 1 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_NAMED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "page_id": warc_records.PAGE_ID_FIELD.lower(),
}


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    date: datetime | None = None,
) -> None:
    """Write one record per row to the new directory ``path``, staging the output until complete.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the greatest key is
    written as a response and the others as revisit records referring to it. Null keys rank lowest,
    a hash breaks ties, and exact duplicate rows produce identical records. Payloads may have any
    length, and null is treated as empty. A null or empty URL becomes ``about:invalid``; spaces and
    control characters in URLs are percent-encoded. Other columns are ignored, and empty input
    produces an empty directory.
    """
    spark = pages.sparkSession
    payload = F.coalesce(column(html).cast("binary"), F.lit(b""))
    rows = pages.select(
        column(key).alias("id"), column(url).alias("url"), payload.alias("payload")
    )
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows = rows.withColumn(
        "record_id", F.md5(F.to_json(F.struct("id", "url", "digest")))
    )
    revisits = _find_revisits(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    records = rows.join(revisits, "record_id", "left").select(
        "record_id",
        "refers_to",
        F.col("id").cast("string").alias("page_id"),
        "url",
        "payload",
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    files = Files(spark)
    with files.staged(path) as staging:
        _write_files(records, files.uri(staging), timestamp, compress)
    release_materialized(revisits)


def read_archives(
    spark: SparkSession,
    path: str,
    range_bytes: int = RANGE_BYTES,
    allow_damaged: bool = False,
) -> DataFrame:
    """Read plain or gzipped archives from a file, directory or glob, returning one row per record.

    Columns: ``record_type``, ``record_id``, ``refers_to``, ``url``, ``page_id``, ``file``, all
    ``headers`` keyed by lowercase name, ``http_head`` (null unless the record contains an HTTP
    message) and the raw ``payload``. Empty files and directories produce no rows. A truncated or
    broken record chain raises ``ValueError``, unless ``allow_damaged`` is set, in which case the
    records before the break are returned.
    """
    listing = spark.read.format("binaryFile").load(path)
    files = listing.select(F.col("_metadata.file_path").alias("file"), "length").where(
        "length > 0"
    )
    ranges_per_file = F.ceil(F.col("length") / range_bytes)
    n_ranges, max_chain_length = (
        n or 1
        for n in files.agg(F.sum(ranges_per_file), F.max(ranges_per_file)).first()
    )
    ranges = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, length - 1, {range_bytes}L))")
    )

    candidates = stored(
        _find_candidate_records(ranges.repartition(n_ranges), range_bytes),
        "warc-candidates",
    )
    spans = _find_reachable_spans(candidates, max_chain_length)
    release_materialized(candidates)
    if not allow_damaged:
        _validate_archives_complete(files, spans)
    records = map_batches(
        spans.repartition(n_ranges), _read_spans, from_arrow_schema(_RECORD_SCHEMA)
    )
    header_cols = [
        F.col("headers")[field].alias(name) for name, field in _NAMED_HEADERS.items()
    ]
    return records.select(*header_cols, "*")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return a materialized mapping from each revisit's ``record_id`` to its response's ID."""
    digests = stored(rows.select("digest", "id", "record_id"), "payload-digests")
    response_id = F.max(F.struct("id", "record_id"))["record_id"].alias("refers_to")
    responses = (
        digests.groupBy("digest")
        .agg(response_id, F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits = salted_join(digests, responses, ["digest"], "record_id").where(
        "record_id != refers_to"
    )
    revisits = stored(revisits.select("record_id", "refers_to").distinct(), "revisits")
    release_materialized(digests)
    return revisits


def _write_files(
    records: DataFrame, output_uri: str, date: str, compress: bool
) -> None:
    """Write one archive per non-empty partition.

    Each task writes a hidden temp file and renames it by partition ID, so retries are idempotent.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, output_dir = _resolve_filesystem(output_uri)
        temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as output:
            for batch in chain([first_batch], batches):
                for row in batch.to_pylist():
                    record = warc_records.format_record(**row, date=date)
                    output.write(
                        zlib.compress(record, wbits=31) if compress else record
                    )
        filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch({"name": [filename]})

    fs, output_dir = _resolve_filesystem(output_uri)
    fs.create_dir(output_dir)
    ship_package(records.sparkSession)
    records.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def _find_candidate_records(ranges: DataFrame, range_bytes: int) -> DataFrame:
    """Find each candidate's ``offset``, ``successor`` and its chain's ``exit`` from the range."""

    def scan(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row in batch.to_pylist():
            offset_pairs = np.array(
                list(_scan_range(**row, size=range_bytes)), np.int64
            )
            offsets, successors = offset_pairs.reshape(-1, 2).T
            yield pa.record_batch(
                {
                    "file": pa.repeat(row["file"], len(offsets)),
                    "offset": offsets,
                    "successor": successors,
                    "exit": _find_chain_exits(offsets, successors),
                }
            )

    return map_batches(
        ranges, scan, "file string, offset long, successor long, exit long"
    )


def _scan_range(
    file: str, length: int, start: int, size: int
) -> Iterator[tuple[int, int]]:
    fs, path = _resolve_filesystem(file)
    with fs.open_input_file(path) as source:
        magic, find_record_end = warc_records.GZIP_MAGIC, warc_records.gzip_record_end
        if source.read_at(len(magic), 0) != magic:
            magic, find_record_end = (
                warc_records.PLAIN_MAGIC,
                warc_records.plain_record_end,
            )
        data = source.read_at(min(size + len(magic) - 1, length - start), start)
        source.seek(start)
        stream = io.BufferedReader(source, _BUFFER_BYTES)
        for match in re.finditer(re.escape(magic), data):
            offset = stream.seek(start + match.start())
            if (end := find_record_end(stream)) and end <= length:
                yield offset, end


def _find_chain_exits(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Use pointer jumping to find each chain's first offset that is not a candidate in the range."""
    exits = successors
    while (is_candidate := np.isin(exits, offsets)).any():
        exits = np.where(
            is_candidate,
            exits.take(np.searchsorted(offsets, exits), mode="clip"),
            exits,
        )
    return exits


def _find_reachable_spans(candidates: DataFrame, max_chain_length: int) -> DataFrame:
    """Return the byte spans (``offset`` to ``exit``) of valid records, at most one per range."""
    node_keys = ["file", "offset"]
    entry_offsets = candidates.select(
        "file", F.explode(F.array("exit", F.lit(0))).alias("offset")
    )
    entries = candidates.join(entry_offsets.distinct(), node_keys, "left_semi")
    entries = entries.selectExpr(
        *node_keys, "exit", "exit AS target", "offset = 0 AS reached"
    )
    entries = stored(entries, "warc-entries")
    # Each iteration doubles both the jump distance and the number of entries reached.
    for _ in range((max_chain_length - 1).bit_length()):
        reached_targets = entries.where("reached").selectExpr(
            "file", "target AS offset", "true AS landed"
        )
        next_hops = entries.selectExpr("file", "offset AS target", "target AS next")
        updated = entries.join(reached_targets, node_keys, "left").join(
            next_hops, ["file", "target"], "left"
        )
        # Give each pointer past the end of its chain a unique negative key to avoid join skew.
        target_expr = "IF(next >= 0, next, -1 - offset) AS target"
        updated = updated.selectExpr(
            *node_keys, "exit", target_expr, "reached OR landed IS TRUE AS reached"
        )
        previous = entries
        entries = stored(updated, "warc-entries")
        release_materialized(previous)
    return entries.where("reached").select(*node_keys, "exit")


def _validate_archives_complete(files: DataFrame, spans: DataFrame) -> None:
    end_offsets = spans.groupBy("file").agg(F.max("exit").alias("end"))
    damaged = (
        files.join(end_offsets, "file", "left").fillna({"end": 0}).where("end < length")
    )
    if first := damaged.orderBy("file").first():
        raise ValueError(f"{first.file} holds no whole WARC record at byte {first.end}")


def _read_spans(spans: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for span in spans.to_pylist():
        for headers, http_head, payload in _read_span_records(**span):
            rows.append(
                dict(
                    zip(
                        _RECORD_SCHEMA.names,
                        (span["file"], headers, http_head, payload),
                    )
                )
            )
            batch_bytes += len(payload) + sum(map(len, headers.values()))
            if batch_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_span_records(file: str, offset: int, exit: int) -> Iterator[tuple]:
    fs, path = _resolve_filesystem(file)
    with fs.open_input_file(path) as source:
        stream = source.get_stream(offset, exit - offset)
        if (
            source.read_at(len(warc_records.GZIP_MAGIC), offset)
            == warc_records.GZIP_MAGIC
        ):
            stream = pa.CompressedInputStream(stream, "gzip")
        yield from warc_records.read_records(io.BufferedReader(stream, _BUFFER_BYTES))
