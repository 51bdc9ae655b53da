"""Test streaming jobs with out-of-order input files and restarts between arrivals."""

import pyarrow.parquet as pq
import pytest

from natalink.plans.births import sex_by_birth
from natalink.queries.sql import load_statement
from natalink.runtime.scratch import materialize_by_key
from natalink.sources.layouts import REC21, REC41, RECH1
from natalink.sources.tables import SurveyTables
from natalink.streaming import jobs, transforms
from natalink.streaming.endpoints import (
    SCORES_SCHEMA,
    AppendedTable,
    SummaryTable,
    read_parquet_stream,
    process_available_data,
    cells_schema,
)
from tests.support import assert_matches_sql
from tests.surveys import read_table

MICRO_BATCHES = ([0, 1], [2], [])


@pytest.fixture
def deliver(spark, odd, tmp_path):
    """Return a helper that writes selected thirds of a table and opens a new stream on them."""

    def write_and_stream(name, schema, chunks):
        table = read_table(name, odd)
        input_dir = tmp_path / name
        input_dir.mkdir(exist_ok=True)
        for chunk in chunks:
            pq.write_table(table[chunk::3], input_dir / f"{chunk}.parquet")
        return read_parquet_stream(spark, input_dir, schema, files_per_batch=1)

    return write_and_stream


def test_deliveries_are_written_exactly_once(deliver, odd, tmp_path):
    for chunks in MICRO_BATCHES:
        deliveries = deliver("deliveries", cells_schema(REC41), chunks)
        valid, invalid = transforms.validate_deliveries(deliveries)
        accepted = process_available_data(
            AppendedTable(valid, str(tmp_path / "accepted"))
        )
        quarantined = process_available_data(
            AppendedTable(invalid, str(tmp_path / "quarantine"))
        )
    assert (
        "m19" in quarantined.columns and (tmp_path / "accepted/rows/anio=2024").is_dir()
    )
    all_deliveries = accepted.unionByName(quarantined.select(*accepted.columns))
    assert_matches_sql(all_deliveries, load_statement("validated_deliveries"), odd)


def test_duplicates_are_dropped_regardless_of_lateness(deliver, odd, tmp_path):
    for chunks in MICRO_BATCHES:
        members = deliver(
            "members", f"{cells_schema(RECH1)}, source_file string", chunks
        )
        roster = transforms.distinct_members(members.filter("source_file = 'RECH1'"))
        stored = process_available_data(AppendedTable(roster, str(tmp_path / "roster")))
    assert_matches_sql(stored, load_statement("distinct_members"), odd)


def test_stream_stream_join_is_independent_of_arrival_order(deliver, odd, tmp_path):
    for birth_chunks, delivery_chunks in zip(MICRO_BATCHES, reversed(MICRO_BATCHES)):
        births = deliver("births", cells_schema(REC21), birth_chunks)
        deliveries = deliver("deliveries", cells_schema(REC41), delivery_chunks)
        joined = transforms.join_births_with_deliveries(births, deliveries)
        stored = process_available_data(AppendedTable(joined, str(tmp_path / "pairs")))
    assert_matches_sql(stored, load_statement("paired_deliveries"), odd)


def test_hot_key_join_is_spread_across_tasks_after_restart(
    spark, small_keys_are_hot, tmp_path
):
    def write_hot_key_rows(name, batch_id, n_rows):
        table = read_table(name)
        key = {"anio": "2023", "caseid": "hot", "bidx": "1", "midx": "1"}
        rows = [key | {"row_no": 1000 * batch_id + i} for i in range(n_rows)]
        (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
        path = tmp_path / f"{name}.parquet" / f"{batch_id}.parquet"
        pq.write_table(table.from_pylist(rows, table.schema), path)

    for batch_id, n_births in enumerate((2, 9)):
        write_hot_key_rows("births", batch_id, n_births)
        write_hot_key_rows("deliveries", batch_id, 100)
        stored = process_available_data(
            *jobs.link_deliveries(spark, str(tmp_path), str(tmp_path / "pairs"))
        )
    assert_matches_sql(stored, load_statement("paired_deliveries"), str(tmp_path))
    task_ids = stored.selectExpr(
        "regexp_extract(input_file_name(), 'part-(.....)')"
    ).distinct()
    assert task_ids.count() > 2
    assert "RocksDB" in (tmp_path / "pairs/checkpoint/offsets/0").read_text()


def test_join_does_not_shuffle_bucketed_roster(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined = spark.range(5).join(
        materialize_by_key(spark.range(100), ["id"], "roster"), "id"
    )
    joined.explain()
    assert capsys.readouterr().out.count("Exchange") == 1 and joined.count() == 5


def test_late_records_are_aggregated_by_utc_event_month(
    spark, deliver, odd, tmp_path, setting
):
    setting("spark.sql.session.timeZone", "Pacific/Kiritimati")
    sex_lookup = sex_by_birth(SurveyTables(spark, odd))
    for chunks in MICRO_BATCHES:
        deliveries = deliver("deliveries", cells_schema(REC41), chunks)
        monthly = transforms.monthly_low_weight(deliveries, sex_lookup)
        stored = process_available_data(
            SummaryTable(monthly, str(tmp_path / "monthly"))
        )
    assert_matches_sql(stored, load_statement("monthly_low_weight"), odd)


def test_alerts_are_emitted_exactly_once(deliver, odd, tmp_path):
    for chunks in MICRO_BATCHES:
        alerts = transforms.risk_alerts(deliver("fold_scores", SCORES_SCHEMA, chunks))
        stored = process_available_data(AppendedTable(alerts, str(tmp_path / "alerts")))
    assert_matches_sql(stored, load_statement("risk_alerts"), odd)
