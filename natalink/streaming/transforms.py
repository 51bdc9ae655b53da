"""Streaming transformations for incoming records and scores.

None of them sets a watermark. Field teams send records months late or without a timestamp, and
that must not cause dropped or duplicated records. State therefore grows with the number of distinct
keys and belongs in the RocksDB state store, which the library's sinks configure on startup.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natalink.functions.cells import CellType, any_unparseable
from natalink.functions.outcome import MALE, RISK_TIERS, is_low_weight, risk_tier
from natalink.names import (
    BIRTH,
    BIRTH_KEY,
    BIRTH_ROW,
    LABEL,
    ROW,
    SEX,
    WEIGHT,
    WOMAN,
    YEAR,
)
from natalink.operators.columns import columns_except
from natalink.operators.joins import find_hot_keys, skew_join
from natalink.plans.incremental import (
    ARRIVAL_COLUMNS,
    HAS_BIRTH_KEY,
    SENT_AT,
    read_deliveries,
)
from natalink.sources.layouts import REC21, REC41, RECH1, Layout
from natalink.sources.survey import read_fields

SECONDS_PER_DAY = 86_400


def validate_deliveries(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse delivery records, add a ``status`` and return the accepted and quarantined records.

    Quarantined records have no birth key (``no_key``) or an unparseable cell (``unreadable``).
    They retain their raw columns.
    """
    parse_errors = [
        any_unparseable(
            (field.raw for field in REC41.fields if field.kind is kind), kind
        )
        for kind in (CellType.INTEGER, CellType.DECIMAL)
    ]
    status = (
        F.when(~F.expr(HAS_BIRTH_KEY), "no_key")
        .when(parse_errors[0] | parse_errors[1], "unreadable")
        .otherwise("accepted")
    )
    records = read_deliveries(raw_df, keep=raw_df.columns).withColumn("status", status)
    accepted = records.filter("status = 'accepted'").drop(
        *columns_except(raw_df, ARRIVAL_COLUMNS)
    )
    return accepted, records.filter("status <> 'accepted'")


def distinct_members(raw_df: DataFrame) -> DataFrame:
    """Deduplicate roster records on their year and cleaned field values."""
    return dedupe_stream(read_fields(raw_df, RECH1.fields, keep=[YEAR]))


def hot_birth_keys(
    raw_births: DataFrame, raw_deliveries: DataFrame
) -> DataFrame | None:
    """Find the join keys with too many records for one task in the data ingested so far."""
    return find_hot_keys(
        *_build_join_sides(raw_births, raw_deliveries), list(BIRTH_KEY)
    )


def join_births_with_deliveries(
    raw_births: DataFrame, raw_deliveries: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Inner-join births and deliveries, emitting a labelled row as soon as both records arrive.

    Join state for ``hot_keys`` is spread across tasks. These keys must not change between restarts.
    """
    (births, deliveries), keys = _build_join_sides(raw_births, raw_deliveries), list(
        BIRTH_KEY
    )
    if hot_keys is None:
        joined = births.join(deliveries, keys)
    else:
        joined = skew_join(births, deliveries, keys, "inner", hot_keys)
    return joined.select(
        BIRTH_ROW, "delivery_row", *keys, SEX, WEIGHT, is_low_weight().alias(LABEL)
    )


def _build_join_sides(
    raw_births: DataFrame, raw_deliveries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def build_side(
        raw_df: DataFrame, layout: Layout, value_col: str, row_col: str
    ) -> DataFrame:
        records = read_fields(
            raw_df, map(layout.field, (WOMAN, BIRTH, value_col)), keep=(ROW, YEAR)
        )
        return records.filter(HAS_BIRTH_KEY).withColumnRenamed(ROW, row_col)

    births = build_side(raw_births, REC21, SEX, BIRTH_ROW)
    return births, build_side(raw_deliveries, REC41, WEIGHT, "delivery_row")


def monthly_low_weight(raw_deliveries: DataFrame, sex_lookup: DataFrame) -> DataFrame:
    """Compute the low birth weight rate by year and month sent (UTC in any session time zone).

    Counts are pre-aggregated map-side under both the male and non-male thresholds, so a hot key
    reaches the join as only a few rows. Every micro-batch reads ``sex_lookup``, so it should be
    bucketed by the join key.
    """
    fields = map(REC41.field, (WOMAN, BIRTH, WEIGHT))
    with_weight = read_fields(raw_deliveries, fields, (YEAR, SENT_AT)).filter(
        F.isnotnull(WEIGHT)
    )
    day = F.date_from_unix_date(
        F.floor(F.unix_seconds(SENT_AT) / SECONDS_PER_DAY).cast("int")
    )
    metrics = {
        "records": F.lit(1),
        "low_if_boy": is_low_weight(sex=F.lit(MALE)),
        "low_otherwise": is_low_weight(sex=F.lit(None)),
    }
    month = F.date_format(day, "yyyy-MM").alias("sent_month")
    rows = with_weight.select(
        *BIRTH_KEY, month, *(c.cast("long").alias(n) for n, c in metrics.items())
    )
    with_sex = _preaggregate_batches(rows, list(metrics)).join(
        sex_lookup, list(BIRTH_KEY), "left"
    )
    low_count_sql = f"sum(IF({SEX} = {MALE}, low_if_boy, low_otherwise))"
    return with_sex.groupBy(YEAR, "sent_month").agg(
        F.expr("sum(records) AS n_births"),
        F.expr(f"{low_count_sql} AS n_low"),
        F.expr(f"{low_count_sql} / sum(records) AS low_rate"),
    )


def risk_alerts(scores: DataFrame) -> DataFrame:
    """Emit an alert the first time a model assigns a case to each of the medium and high tiers."""
    tier = risk_tier("probability").alias("risk_tier")
    tiers = scores.select("run_name", "modelo", "case_id", tier)
    return dedupe_stream(tiers.filter(F.col("risk_tier") != RISK_TIERS[0]))


def dedupe_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream on all columns.

    Streaming deduplication has no map-side step, so all copies of a heavily duplicated row would
    go to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """
    return _preaggregate_batches(stream, []).dropDuplicates()


def _preaggregate_batches(stream: DataFrame, sum_cols: list[str]) -> DataFrame:
    """Sum ``sum_cols`` within each Arrow batch, grouping by all other columns."""
    columns = stream.columns
    group_cols = columns_except(stream, sum_cols)

    def aggregate_batches(batches):
        for batch in batches:
            groups = pa.table(batch).group_by(group_cols, use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in sum_cols])
            sums = sums.rename_columns({f"{name}_sum": name for name in sum_cols})
            yield from sums.select(columns).to_batches()

    return stream.mapInArrow(aggregate_batches, stream.schema.toNullable())
