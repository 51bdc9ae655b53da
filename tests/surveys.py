"""Variants of the smallest test survey. All data quality issues injected here are synthetic."""

from __future__ import annotations

import csv
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from natalink.sources.layouts import LAYOUTS, RECORD_TABLES
from tests.support import data_dir

EDGE_CASE_CELLS = [
    None,
    "",
    "\t",
    "NA",
    " #N/A N/A ",
    "na",
    "-0",
    "-0.0",
    "+1",
    "01",
    "1.",
    " 2.000\n",
    ".5",
    "1e2",
    "1e100",
    "1d",
    "3,5",
    "9" * 15,
    "9" * 16,
    "\N{NO-BREAK SPACE}1",
    "\N{ARABIC-INDIC DIGIT ONE}",
    "it's ${x}",
]
EDGE_CASE_LINES = [None, "", " \t", '"open', 'a"b', '"a""b",', ",,,,,,,,,,,,,,", '""']


def read_table(name: str, folder: str | None = None) -> pa.Table:
    return pq.read_table(f"{folder or data_dir('sf0.001')}/{name}.parquet")


def write_edge_case_survey(folder: Path) -> str:
    """Write a survey with injected data quality issues.

    Covers malformed cells and years, null keys, duplicate and conflicting records, and
    duplicate provinces.
    """
    rng = random.Random(7)
    for name in RECORD_TABLES:
        table = read_table(name)
        rows = table.to_pylist()
        columns = set(table.column_names) - {
            "row_no",
            "anio",
            "sent_at",
            "source_file",
            "header",
        }
        # Longitudes far beyond 360 degrees lose too much precision to compare distance formulas.
        columns = sorted(columns - {"longitudx"})
        duplicates = [
            dict(row) for row in rng.choices(rows, k=len(rows) // 10) + rows[:1] * 3
        ]
        bad_year_rows = [
            row | {"anio": year} for row in rows[::40] for year in ("", "02024")
        ]
        for row_no, row in enumerate(
            duplicates + bad_year_rows, max(table["row_no"].to_pylist()) + 1
        ):
            row["row_no"] = row_no if row_no % 2 else -row_no
        rows += duplicates + bad_year_rows
        for row in rng.sample(rows, len(rows) // 8):
            column = rng.choice(
                [col for col in columns if row[col] is not None] or columns
            )
            row[column] = rng.choice(
                EDGE_CASE_LINES if column == "line" else EDGE_CASE_CELLS
            )
            row["sent_at"] = rng.choice([row["sent_at"], None])
        if "header" in table.column_names:
            rows[0]["header"], rows[1]["header"], rows[2]["source_file"] = (
                '"CASEID',
                "",
                "REC00",
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), folder / f"{name}.parquet"
        )

    provinces = read_table("provinces")
    duplicate_provinces = [
        row | {"inei": f" {row['inei']}", "macroregion_inei": None, "latitude": "91"}
        for row in provinces.to_pylist()[::5]
    ]
    _append(provinces, duplicate_provinces, folder / "provinces.parquet")
    codebook_entry = {"question": "hv201", "code": 0, "label": "it's \\ ${x}"}
    _append(read_table("codebook"), [codebook_entry], folder / "codebook.parquet")
    scores_by_model = {
        "positives": [(1, 0.2), (1, 0.9)],
        "constant": [(1, 0.5), (0, 0.5), (0, 0.5)],
        "unusable": [
            (2, 0.5),
            (1, 1.5),
            (0, float("nan")),
            (None, 0.8),
            (1, float("inf")),
        ],
        "zeros": [(1, 0.0), (0, -0.0), (0, 1.0)],
    }
    score_rows = [
        dict(
            case_id=1,
            run_name="odd",
            modelo=model,
            fold=1,
            outcome=outcome,
            probability=score,
        )
        for model, pairs in scores_by_model.items()
        for outcome, score in pairs
    ]
    _append(read_table("fold_scores"), score_rows, folder / "fold_scores.parquet")
    return str(folder)


def write_skewed_survey(folder: Path, household_id: str, times: int) -> str:
    """Write a survey with ``times`` extra copies of one household's records in every file."""
    for name in (*RECORD_TABLES, "provinces", "codebook"):
        table = read_table(name)
        hot_rows = [
            row
            for row in table.to_pylist()
            if "row_no" in row and household_id in str(row)
        ]
        offsets = range(10**6, (times + 1) * 10**6, 10**6)
        duplicates = [
            row | {"row_no": row["row_no"] + offset}
            for offset in offsets
            for row in hot_rows
        ]
        _append(table, duplicates, folder / f"{name}.parquet")
    return str(folder)


def write_empty_survey(folder: Path) -> str:
    for name in (*RECORD_TABLES, "provinces", "codebook", "fold_scores"):
        pq.write_table(read_table(name).slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


def write_csv_tree(root: Path) -> str:
    """Write the smallest survey in its published CSV layout.

    Sources with multiple headers are written as one part file per header.
    """
    for layout in LAYOUTS:
        parts = defaultdict(list)
        for row in read_table(layout.table).sort_by("row_no").to_pylist():
            if row.get("source_file", layout.name) == layout.name:
                parts[row["anio"], row.get("header")].append(row)
        for part_index, ((year, header), rows) in enumerate(parts.items()):
            path = (
                root / year / f"module of {layout.table}" / f"{layout.name}_{year}.csv"
            )
            if header is None:
                columns = [field.header for field in reversed(layout.fields)]
                write_csv(
                    path,
                    [columns, *([row[col.lower()] for col in columns] for row in rows)],
                )
            else:
                path.mkdir(parents=True, exist_ok=True)
                text = "\n".join([header, *(row["line"] or "" for row in rows)]) + "\n"
                (path / f"piece {part_index}.csv").write_text(
                    text, layout.encoding, errors="ignore"
                )
    for name, path in (
        ("provinces", "geo/ubigeo_provincia.csv"),
        ("codebook", "codebook.csv"),
    ):
        table = read_table(name)
        write_csv(
            root / path,
            [table.column_names, *(row.values() for row in table.to_pylist())],
        )
    return str(root)


def write_csv(path: Path, rows, encoding: str = "utf-8") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(rows)


def _append(table: pa.Table, rows: list[dict], path: Path) -> None:
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]), path
    )
