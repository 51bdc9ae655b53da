from datetime import UTC, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from natalink import cli
from natalink.operators.packing import unpack
from natalink.plans import incremental, linkage, loading, master, modules
from natalink.queries.sql import expand_references, load_statement
from natalink.sources.layouts import REC41
from natalink.sources.sinks import KeyedTable, YearlyTable, read_result
from natalink.sources.tables import SurveyTables
from natalink.streaming.endpoints import cells_schema
from tests.support import assert_matches_sql, assert_same_rows, frame, rows_of, run_sql
from tests.surveys import write_skewed_survey


def make_delivery_row(row_no, case_id, day, weight_grams):
    sent_at = day and datetime(2023, 1, day, tzinfo=UTC)
    return (
        row_no,
        "2023",
        sent_at,
        case_id,
        "1",
        None,
        None,
        None,
        weight_grams,
        None,
        None,
    )


def test_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    early = [
        make_delivery_row(1, "a", 5, "3000"),
        make_delivery_row(2, "b", 1, "2000"),
        make_delivery_row(3, "c", 1, "1"),
    ]
    late = [
        make_delivery_row(4, "a", 4, "1"),
        make_delivery_row(5, "b", 1, ""),
        make_delivery_row(6, "c", None, "2"),
    ]
    late.append(make_delivery_row(7, " ", 9, "s/d"))
    for name, batches in {
        "in order": [early, late],
        "shuffled": [late, early, late],
    }.items():
        current, quarantine = (
            KeyedTable(spark, tmp_path / name / subdir) for subdir in "cq"
        )
        for batch in batches:
            batch_df = frame(spark, batch, cells_schema(REC41))
            incremental.upsert_deliveries(batch_df, current, quarantine)
        current_df = current.read().select("row_no", "peso_bebe_nacimiento_gr")
        assert_same_rows(current_df, [(1, 3000.0), (5, None), (3, 1.0)])
        assert_same_rows(quarantine.read().select("row_no", "m19"), [(7, "s/d")])


def test_single_row_upsert_rewrites_one_bucket(spark, tmp_path):
    rows = [(year, key, 0) for year in "12" for key in range(200)]
    schema = "anio string, k long, v long"
    KeyedTable(spark, tmp_path, buckets=16).upsert(
        frame(spark, rows, schema), ["anio", "k"], ["v"]
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    table = KeyedTable(spark, tmp_path)
    table.upsert(frame(spark, [("1", 0, 1)], schema), ["anio", "k"], ["v"])
    assert (
        len(files_before) == 32
        and len(set(tmp_path.rglob("*.parquet")) - files_before) == 1
    )
    assert_same_rows(table.read(), [("1", 0, 1), *rows[1:]])


def test_query_outputs_persist_after_command_finishes(spark, tmp_path, tiny):
    for name in ("csv_bad_lines", "model_leaderboard"):
        cli.main(["query", name, "--tables", tiny, "--output", str(tmp_path / name)])
        assert_matches_sql(
            read_result(spark, f"{tmp_path}/{name}/result"), load_statement(name), tiny
        )
    quarantine = read_result(spark, f"{tmp_path}/csv_bad_lines/rejected_lines")
    rejected_sql = expand_references(
        "SELECT row_no, line, reason FROM {csv_bad_lines} WHERE rejected"
    )
    assert_matches_sql(
        quarantine.select("row_no", "line", "reason"), rejected_sql, tiny
    )
    leaderboard_dir = tmp_path / "model_leaderboard" / "metricas_modelo"
    assert list(leaderboard_dir.glob("*.csv"))
    assert_matches_sql(
        read_result(spark, str(leaderboard_dir)),
        load_statement("model_leaderboard"),
        tiny,
    )


def test_cli_adds_years_incrementally(spark, tmp_path, tiny, caplog, capsys):
    path_args = ["--tables", tiny, "--output", str(tmp_path)]
    cli.main(["build-master", *path_args, "--years", "2023"])
    assert (
        "rows before and" in caplog.text
        and capsys.readouterr().out.count("|2023|") == 5
    )
    cli.main(["add-year", *path_args])
    cli.main(["add-year", *path_args, "--years", "2024"])
    table = YearlyTable(spark, tmp_path)
    assert_matches_sql(table.read(), load_statement("build_master"), tiny)
    expected_preview = rows_of(table.read(["2024"]).select("birth_row", "anio"))[:5]
    assert [
        row[:2] for row in master.preview(table.read()).collect()
    ] == expected_preview
    with pytest.raises(ValueError, match="not the latest year"):
        incremental.add_survey_year(table, SurveyTables(spark, tiny), "2023")


def test_cli_reports_missing_file(spark, tmp_path, csv_tree, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["link", "--csv", csv_tree, "--years", "1999", "--output", str(tmp_path)]
        )
    assert "_1999.csv is absent" in capsys.readouterr().err


def test_cli_runs_queries_and_streams(spark, tmp_path, tiny):
    calendar_dir = str(tmp_path / "calendar")
    alerts_dir = str(tmp_path / "alerts")
    csv_args = ["--result-format", "csv"]
    cli.main(
        [
            "query",
            "calendar_by_woman",
            "--tables",
            tiny,
            "--output",
            calendar_dir,
            *csv_args,
        ]
    )
    stored = read_result(spark, calendar_dir).withColumns(
        {
            "column_numbers": F.from_json("column_numbers", "array<long>"),
            "calendars": F.from_json("calendars", "array<string>"),
        }
    )
    assert_matches_sql(stored, load_statement("calendar_by_woman"), tiny)
    cli.main(["stream", "risk_alerts", "--tables", tiny, "--output", alerts_dir])
    assert_matches_sql(
        spark.read.parquet(f"{alerts_dir}/rows"), load_statement("risk_alerts"), tiny
    )


def test_loading_resumes_and_reloads_by_year(spark, tmp_path, tiny):
    survey = SurveyTables(spark, tiny)
    output_dir = str(tmp_path)

    def get_stored_files(year):
        df = loading.read_stored_modules(spark, output_dir, ["dwelling"], [year])[
            "dwelling"
        ]
        return set(df.select(F.input_file_name()).collect())

    loading.load_survey_years(survey.only(["2023"]), output_dir, ["dwelling"])
    files_2023 = get_stored_files("2023")
    loading.load_survey_years(survey, output_dir, ["dwelling", "health"])
    files_2024 = get_stored_files("2024")
    loading.load_survey_years(
        survey.only(["2024"]), output_dir, ["dwelling"], reload=True
    )
    assert (
        get_stored_files("2023") == files_2023
        and get_stored_files("2024") != files_2024
    )

    stored = loading.read_stored_modules(
        spark, output_dir, ["dwelling", "health", loading.QUARANTINE_TABLE]
    )
    assert_same_rows(stored["dwelling"], modules.dwelling(survey))
    assert_same_rows(stored["health"], modules.health(survey))
    n_rejected = (
        run_sql(load_statement("csv_bad_lines"), tiny)["rejected"]
        .to_pylist()
        .count(True)
    )
    assert stored[loading.QUARANTINE_TABLE].count() == n_rejected


def test_linkage_row_counts_match_plain_joins(spark, odd):
    observation = Observation()
    linked = linkage.link_survey(
        SurveyTables(spark, odd, ["2024"]), observation
    ).toArrow()
    stages = run_sql(load_statement("linkage_attrition"), odd).to_pylist()
    row_counts = {
        row["stage"]: row["n_rows"] for row in stages if row["anio"] == "2024"
    }
    assert tuple(observation.get.values()) == (
        row_counts["programs"],
        row_counts["dedupe_year"],
        96,
    )
    assert linked.num_rows == row_counts["dedupe_year"]


def test_duplicates_in_every_file_do_not_cause_join_explosion(spark, tmp_path, tiny):
    expected = run_sql(load_statement("build_master"), tiny)
    skewed_dir = write_skewed_survey(
        tmp_path, min(expected["id_hogar"].to_pylist()), times=2000
    )
    observation = Observation()
    survey = SurveyTables(spark, skewed_dir)
    assert_same_rows(master.survey_master(survey), expected)
    linkage.link_survey(survey, observation).toArrow()
    assert observation.get["rows_before"] > 2000**10


def test_linkage_reports_missing_module(spark, tiny):
    survey = SurveyTables(spark, tiny)
    with pytest.raises(ValueError, match="needs module programs"):
        module_subset = modules.read_modules(survey, linkage.LINKED_MODULES[:-1])
        linkage.link_births(module_subset, survey.codebook())


def test_union_years_fills_missing_column_with_null(odd_master):
    df_2023 = unpack(odd_master.filter("anio = '2023'")).drop("tiene_tv")
    yearly_dfs = [odd_master.filter("anio = '2024'"), df_2023]
    actual = (
        unpack(linkage.union_years(yearly_dfs))
        .groupBy("anio")
        .agg(F.count("tiene_tv") > 0)
    )
    assert_same_rows(actual, [("2023", False), ("2024", True)])
