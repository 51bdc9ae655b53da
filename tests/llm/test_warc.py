"""Tests for WARC reads and writes. The pages and the forged and corrupt records are synthetic."""

import gzip
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from natalink.llm import queries, warc
from natalink.llm.warc import read_archives, write_archives
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, frame

PAGE_SCHEMA = "page_id long, url string, html string"


def header(length: int) -> bytes:
    return b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % length


def record(block: bytes) -> bytes:
    return header(len(block)) + block + b"\r\n\r\n"


def member(block: bytes) -> bytes:
    """Build a record as an uncompressed gzip member, so nested gzip members stay visible."""
    return gzip.compress(record(block), compresslevel=0)


@pytest.mark.parametrize(
    "wrap, range_bytes", [(record, 61), (record, 10**6), (member, 150)]
)
def test_records_inside_payloads_are_rejected(spark, tmp_path, wrap, range_bytes):
    forgery_ending_at_record_boundary = b"text " + header(4) + b"tail"
    blocks = [
        b"first",
        wrap(b"forged") * 6,
        forgery_ending_at_record_boundary,
        b"",
        header(10**9),
        b"WARC/1.1\r\n\x1f\x8b\x08" * 20,
        *(b"%d" % n for n in range(6)),
        wrap(b"first"),
    ]
    (tmp_path / "a b+%.warc").write_bytes(b"".join(map(wrap, blocks)))
    (tmp_path / "other.warc").write_bytes(wrap(b"other file"))
    (tmp_path / "empty.warc").touch()
    actual_df = read_archives(spark, str(tmp_path), range_bytes).select("payload")
    assert_same_rows(actual_df, [(block,) for block in [*blocks, b"other file"]])


def test_scan_range_returns_nested_records_as_unverified_candidates(tmp_path):
    path = tmp_path / "a.warc"
    file_size = path.write_bytes(record(record(b"forged")))
    assert len(list(warc._scan_range(path.as_uri(), file_size, 0, file_size))) == 2


def test_reads_whole_file_gzip_with_folded_header(spark, tmp_path):
    folded_record = record(b"a").replace(
        b"resource\r\n", b"resource\r\nNote: one\r\n\ttwo\r\n"
    )
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(folded_record + record(b"b")))
    actual_df = read_archives(spark, str(tmp_path)).select("payload", "headers.note")
    assert_same_rows(actual_df, [(b"a", "one two"), (b"b", None)])


@pytest.mark.parametrize("wrap", [record, member])
def test_truncated_file_error_reports_name_and_offset(spark, tmp_path, wrap):
    (tmp_path / "cut.warc").write_bytes(
        wrap(b"whole") + wrap(wrap(b"forged") + b"x" * 50)[:-30]
    )
    with pytest.raises(ValueError, match=f"cut.warc .* at byte {len(wrap(b'whole'))}"):
        read_archives(spark, str(tmp_path))
    recovered_df = read_archives(spark, str(tmp_path), allow_damaged=True)
    assert_same_rows(recovered_df.select("payload"), [(b"whole",)])


@pytest.mark.parametrize("compress", [False, True])
def test_edge_case_pages_round_trip(spark, tmp_path, compress):
    large_html = "é" * 500
    nested_warc = record(b"forged").decode() * 2
    huge_html = "<p>long</p>" * 500_000
    rows = [
        (1, "http://a.test/é", large_html),
        (2, "http://b.test/", large_html),
        (None, "http://c.test/", large_html),
        (3, None, None),
        (4, "", ""),
        (5, "http://d.test/a b\r\nContent-Length: 0", nested_warc),
        (6, "http://e.test/", huge_html),
        (1, "http://a.test/é", large_html),
    ]
    pages_df = with_conflicting_columns(
        frame(spark, rows, PAGE_SCHEMA), "id payload digest record_id refers_to"
    )
    path = str(tmp_path / "archives")
    write_archives(
        pages_df, path, compress=compress, date=datetime(2024, 1, 2, tzinfo=UTC)
    )
    records_df = read_archives(spark, path)
    payload = F.col("payload").cast("string")
    assert_same_rows(
        records_df.select("page_id", "url", "record_type", payload),
        [
            ("1", "http://a.test/é", "revisit", ""),
            ("1", "http://a.test/é", "revisit", ""),
            ("2", "http://b.test/", "response", large_html),
            (None, "http://c.test/", "revisit", ""),
            ("3", "about:invalid", "response", ""),
            ("4", "about:invalid", "response", ""),
            (
                "5",
                "http://d.test/a%20b%0D%0AContent-Length:%200",
                "response",
                nested_warc,
            ),
            ("6", "http://e.test/", "response", huge_html),
        ],
    )
    assert (
        records_df.select("headers").first().headers["warc-date"]
        == "2024-01-02T00:00:00Z"
    )
    for file in (tmp_path / "archives").glob("part-*"):
        content = gzip.decompress(file.read_bytes()) if compress else file.read_bytes()
        assert content.startswith(b"WARC/1.1\r\nWARC-Type: ") and content.endswith(
            b"\r\n\r\n"
        )


def test_retried_and_failed_tasks_add_no_extra_records(spark, tmp_path):
    schema = (
        "record_id string, refers_to string, page_id string, url string, payload binary"
    )
    records_df = frame(
        spark, [(f"{n:032x}", None, str(n), None, b"x") for n in range(9)], schema
    )
    (tmp_path / ".left by a lost task").write_bytes(record(b"unfinished"))
    for _ in range(2):
        warc._write_files(
            records_df, tmp_path.as_uri(), "2024-01-02T00:00:00Z", compress=True
        )
    actual_df = read_archives(spark, str(tmp_path)).select("page_id")
    assert_same_rows(actual_df, records_df.select("page_id"))


@pytest.mark.parametrize(
    "html",
    [
        [],
        [
            None,
            "",
            "a" * 999,
            "a" * 999,
            "é" * 500,
            "é" * 500,
            "b" * 1000,
            *["hot" * 400] * 200,
        ],
    ],
    ids=["empty", "copies"],
)
def test_revisit_resolution_matches_sql(spark, tmp_path, html):
    columns = [
        pa.array(range(len(html)), pa.int64()),
        *[pa.array(html, pa.string())] * 2,
    ]
    pq.write_table(
        pa.table(columns, ["page_id", "url", "html"]), tmp_path / "pages.parquet"
    )
    folder = str(tmp_path)
    assert_matches_sql(
        queries.archived_pages(spark, folder), queries.ARCHIVED_PAGES_SQL, folder
    )
