from dataclasses import replace

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from natalink.operators.packing import pack, unpack
from natalink.plans import audits, modules
from natalink.sources import layouts as files
from natalink.sources.lines import LINES_SCHEMA, find_invalid_lines, split_lines
from natalink.sources.sinks import YearlyTable, write_result
from natalink.sources.tables import SurveyTables
from tests.support import assert_same_rows, frame, rows_of
from tests.surveys import read_table, write_csv

SAMPLE_CASE_ID = "000000001  2"


def write_source_csv(root, layout, header, *rows, year="2023"):
    path = root / year / "any module" / f"{layout.name}_{year}.csv"
    write_csv(
        path,
        [header or [field.header for field in layout.fields], *rows],
        layout.encoding,
    )
    return path


def add_failing_column(df):
    return df.withColumn("x", F.raise_error(F.lit("stopped")).cast("long"))


def test_each_line_is_parsed_with_its_own_header(spark):
    # The malformed lines are synthetic test data.
    long_text = 'x,"" ' * 20_000
    lines = [
        ("CASEID,VCOL,VCAL", 'a,1,"x, ""y"""', None),
        ('"VCAL",CASEID,VCOL,VCOL', ",b,2,3", None),
        ("CASEID,VCOL,VCAL", f'c,"","{long_text}"', None),
        ("CASEID,VCOL,VCAL", "d", "short"),
        ("CASEID,VCOL,VCAL", "e,5,z,", "long"),
        ("CASEID,VCOL,VCAL", 'f,6,"z" ', "malformed"),
        ("CASEID,VCOL,VCAL", " \t", "empty"),
        ("CASEID,VCOL, VCAL", "g,7,z", "missing_column"),
        ('CASEID,VCOL,"VCAL', None, "bad_header"),
    ]
    rows = [
        (i, "2023", "REC82", header, line) for i, (header, line, _) in enumerate(lines)
    ]
    lines_df = frame(spark, rows, LINES_SCHEMA)
    expected_rows = [
        ("a", "1", 'x, "y"'),
        ("b", "2", ""),
        ("c", "", long_text.replace('""', '"')),
        ("d", "", ""),
        ("e", "5", "z"),
    ]
    assert_same_rows(
        split_lines(lines_df, files.REC82).drop("row_no", "anio"), expected_rows
    )
    expected_errors = [(i, line[2]) for i, line in enumerate(lines) if line[2]]
    assert_same_rows(
        find_invalid_lines(lines_df).select("row_no", "reason"), expected_errors
    )


def test_audit_skips_missing_tables(spark, tmp_path):
    survey = SurveyTables(spark, str(tmp_path))
    assert (
        audits.duplicate_key_report(survey, [files.RECH0, files.REC82]).collect() == []
    )
    assert sorted(message.split(":")[0] for message in survey.skipped) == [
        "REC82",
        "RECH0",
    ]


def test_reports_year_with_missing_required_file(spark, tmp_path, caplog):
    women = read_table("women")
    is_dropped = (pc.field("source_file") == "REC84DV") & (pc.field("anio") == "2024")
    pq.write_table(women.filter(~is_dropped), tmp_path / "women.parquet")
    survey = SurveyTables(spark, tmp_path)
    survey.report_gaps([files.REC0111, files.REC84DV])
    assert (
        survey.skipped == ["REC84DV has no records of 2024"]
        and survey.skipped[0] in caplog.text
    )


@pytest.mark.parametrize("result_format", ["parquet", "csv"])
def test_write_result_is_atomic(spark, tmp_path, result_format):
    rows = [(' a,"b"\nc ', 1, 0.5), (None, None, 2.0)]
    df = frame(spark, rows, "text string, x long, y double")
    path = tmp_path / "result"
    with pytest.raises(Exception, match="stopped"):
        write_result(add_failing_column(df), str(path), result_format)
    assert not path.exists()
    written_df = write_result(pack(df, ["text"], "numbers"), str(path), result_format)
    assert_same_rows(unpack(written_df), df)
    with pytest.raises(FileExistsError):
        write_result(df, str(path), result_format)


def test_replace_years_is_atomic(spark, tmp_path):
    table = YearlyTable(spark, tmp_path)
    schema = "anio string, x long"
    initial_rows = [("2023", 1), ("2024", 2), ("02024", 3), ("", 4)]
    table.replace_years(
        frame(spark, initial_rows, schema), [year for year, _ in initial_rows]
    )
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace_years(
            add_failing_column(frame(spark, initial_rows, schema)), ["2023"]
        )
    assert_same_rows(table.read(), initial_rows)

    table.replace_years(frame(spark, [("2024", 9)], schema), ["2024", "02024"])
    assert_same_rows(table.read(), [("2023", 1), ("2024", 9), ("", 4)])
    assert_same_rows(table.read(["2024"]), [("2024", 9)])
    assert_same_rows(snapshot_df, initial_rows)
    table.replace_years(frame(spark, [], schema), table.years())
    assert table.read().count() == 0
    (snapshot_folder,) = {file.split("/")[-3] for file in snapshot_df.inputFiles()}
    assert snapshot_folder in {
        folder.split("/")[-1] for folder in table.unused_folders()
    }
