"""Sources and sinks for the streaming jobs.

Spark's checkpoint tracks processed input files, and its file sink tracks committed output files.
A job restarted on the same directory therefore retains exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from natalink.names import YEAR
from natalink.operators.columns import union_all
from natalink.runtime.files import Files, escape_glob
from natalink.sources.layouts import Layout
from natalink.sources.sinks import YearlyTable, read_by_year
from natalink.sources.tables import distinct_years

# Process all available data, then stop. Use ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Mapping = {"availableNow": True}
# Split a backlog into micro-batches of this size, so a failure reprocesses only one batch.
BYTES_PER_BATCH = 16 << 30
SCORES_SCHEMA = "case_id bigint, run_name string, modelo string, fold int, outcome int, probability double"
# State is never evicted in these jobs, so it must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_stream_writer(stream_df: DataFrame, trigger: Mapping) -> DataStreamWriter:
    """Build a stream writer, setting the session's state store to RocksDB if none is configured."""
    conf = stream_df.sparkSession.conf
    for key, value in STATE_SETTINGS.items():
        conf.set(key, conf.get(key, value))
    return stream_df.writeStream.trigger(**trigger)


def cells_schema(layout: Layout) -> str:
    """Return the DDL schema for a file's landed records."""
    columns_ddl = ", ".join(f"{field.raw} string" for field in layout.fields)
    return f"row_no bigint, {YEAR} string, sent_at timestamp, {columns_ddl}"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    path = str(path)
    if Files(spark).is_file(path):
        # The file source requires a directory or a glob, so wrap a single file name in a glob.
        folder, separator, name = escape_glob(path).rpartition("/")
        path = f"{folder}{separator}{{{name}}}"
    return reader.parquet(path)


@dataclass(frozen=True)
class AppendedTable:
    """A sink that appends to ``<folder>/rows``, partitioned by year if that column exists."""

    stream: DataFrame
    folder: str

    def start(self, trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
        writer = _build_stream_writer(self.stream, trigger).format("parquet")
        if YEAR in self.stream.columns:
            writer = writer.partitionBy(YEAR)
        return writer.start(
            f"{self.folder}/rows", checkpointLocation=f"{self.folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        spark = self.stream.sparkSession
        path = f"{self.folder}/rows"
        schema = self.stream.schema
        if YEAR in schema.names:
            return read_by_year(spark, path, schema)
        return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class SummaryTable:
    """A sink for a small streaming aggregate, replaced atomically after each micro-batch."""

    stream: DataFrame
    folder: str

    def start(self, trigger: Mapping = AVAILABLE_NOW) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, _: int) -> None:
            summary_df = batch_df.persist()
            try:
                self._table().replace_years(summary_df, distinct_years(summary_df))
            finally:
                summary_df.unpersist()

        writer = (
            _build_stream_writer(self.stream, trigger)
            .outputMode("complete")
            .foreachBatch(write_batch)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def read(self) -> DataFrame:
        return self._table().read()

    def _table(self) -> YearlyTable:
        return YearlyTable(self.stream.sparkSession, f"{self.folder}/rows")


def run(
    tables: Sequence[AppendedTable | SummaryTable], trigger: Mapping = AVAILABLE_NOW
) -> None:
    """Run each table's streaming query until it terminates. If any query fails, stop them all."""
    queries = []
    try:
        queries.extend(table.start(trigger) for table in tables)
        active_queries = queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def process_available_data(*tables: AppendedTable | SummaryTable) -> DataFrame:
    """Process data added since the last run, then union the tables using the first one's columns."""
    run(tables)
    return union_all(table.read().select(*tables[0].stream.columns) for table in tables)
