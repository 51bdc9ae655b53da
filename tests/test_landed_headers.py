"""Tests that each header in a table of raw CSV lines is resolved once rather than per line."""

import pytest

from natalink.sources import lines
from natalink.sources.layouts import LINES_TABLE, PROGRAMS, RECH5
from natalink.sources.tables import SurveyTables, table_path
from tests.support import assert_same_rows, frame


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    # All headers and lines here, including the malformed ones, are synthetic.
    records = []
    for layout in (PROGRAMS, RECH5):
        columns = [field.header for field in layout.fields]
        line = ",".join(map(str, range(len(columns))))
        headers = {
            "2023": [columns, columns[:-1]],
            "2024": [columns[::-1], ['a"b', *columns]],
        }
        for year, year_headers in headers.items():
            records += [
                (year, layout.name, ",".join(header), line) for header in year_headers
            ]
    folder = str(tmp_path_factory.mktemp("landed"))
    rows = [(row_no, *record) for row_no, record in enumerate(records)]
    frame(spark, rows, lines.LINES_SCHEMA).write.parquet(
        table_path(folder, LINES_TABLE)
    )
    return folder


@pytest.mark.parametrize("layout, usable", [(PROGRAMS, 3), (RECH5, 2)])
@pytest.mark.parametrize("limit, is_known", [(3, True), (2, False)])
def test_header_lookup_falls_back_to_per_line_parsing_above_limit(
    spark, landed, monkeypatch, capsys, layout, usable, limit, is_known
):
    monkeypatch.setattr(lines, "MAX_KNOWN_HEADERS", limit)
    survey = SurveyTables(spark, landed)
    cells_df = survey.cells(layout)
    cells_df.explain()
    assert ("array_position" not in capsys.readouterr().out) == is_known
    assert cells_df.count() == usable
    assert_same_rows(cells_df, lines.split_lines(survey.lines(), layout))


def test_oversized_header_does_not_drop_rows(spark, landed, monkeypatch):
    monkeypatch.setattr(lines, "MAX_KNOWN_HEADER_BYTES", 5)
    assert SurveyTables(spark, landed).cells(RECH5).count() == 2


def test_headers_are_not_reused_across_years(spark, landed):
    survey = SurveyTables(spark, landed)
    counts = [
        survey.only([year]).cells(RECH5).count() for year in ("2022", "2023", "2024")
    ]
    assert counts == [0, 1, 1]
