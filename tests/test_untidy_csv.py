"""CSV ingestion neither drops nor adds lines. The malformed test files are synthetic."""

import random
import re

import pytest

from natalink import cli
from natalink.sources import layouts as files
from natalink.sources.lines import is_well_formed
from tests.support import assert_same_rows, rows_of


def write_raw_csv(root, relative_path, text, encoding="utf-8"):
    path = root / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))


def reference_parse_records(lines, n_fields):
    """Yield each record or malformed line, finding record boundaries by brute force."""
    start = 0
    while start < len(lines):
        end = start + 1
        for stop in (
            range(start + 2, len(lines) + 1) if not is_well_formed(lines[start]) else ()
        ):
            text = "\n".join(lines[start:stop])
            if is_well_formed(text):
                end = (
                    stop
                    if re.sub('"[^"]*"', "", text).count(",") == n_fields - 1
                    else end
                )
            if text.count('"') % 2 == 0:
                break
        yield "\n".join(lines[start:end])
        start = end


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_every_line_is_loaded_or_quarantined(
    spark, tmp_path, setting, caplog, split_bytes
):
    lines = [f"h{n},x,1" + ("\r\n", "\n", "\r")[n % 3] for n in range(300)]
    lines[10], lines[120] = 'h10,"open,1\n', 'h120,x,tube 5"\n'
    lines[150] = 'h150,"á\r\nb\nc ""d""",1\r\n   \n\n'
    lines[200], lines[203] = 'h200,"paired\n', 'strays",1\n'
    for layout, answer_col in ((files.RECH23, "HV201"), (files.PROGRAMS, "QH91")):
        text = f"HHID,OTRO,{answer_col}\r\n" + "".join(lines)
        write_raw_csv(
            tmp_path, f"in/2023/a+b 100%/{layout.name}_2023.csv", text, layout.encoding
        )
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    cli.main(["ingest", "--csv", f"{tmp_path}/in", "--output", f"{tmp_path}/out"])

    sources = files.RECH23.name, files.PROGRAMS.name
    loaded_keys = [f"h{n}" for n in range(300) if n not in (10, 120, 201, 202, 203)]
    records = spark.read.parquet(f"{tmp_path}/out/records")
    actual = records.selectExpr("source_file", "cells[0]", "cells[1]")
    assert_same_rows(
        actual, [(name, key, "1") for name in sources for key in loaded_keys]
    )
    actual = spark.read.parquet(f"{tmp_path}/out/quarantine").select(
        "source_file", "line", "reason"
    )
    malformed = lines[10].strip(), lines[120].strip()
    assert_same_rows(
        actual, [(name, line, "malformed") for name in sources for line in malformed]
    )
    assert "RECH23_2023.csv: 295 records loaded, 2 lines quarantined" in caplog.text
    assert (
        "RECH23_2023.csv has 1 cells whose inner lines look like records" in caplog.text
    )
