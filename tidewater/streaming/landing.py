"""The consumer: read the topic as a stream, parse each message under the profile
schema and append the rows to a Parquet folder with a checkpoint.

The file sink commits each micro-batch to ``_spark_metadata`` after the data files, so
readers that go through Spark see every message exactly once, whatever the number of
micro-batches or restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import utc_date
from tidewater.operators.messages import land_columns, with_profile
from tidewater.schemas import MESSAGE_POSITION, PROFILE_FIELDS
from tidewater.sinks.workspace import hadoop_path
from tidewater.streaming.positions import distinct_positions


class LandingConflict(RuntimeError):
    """The output already holds a committed landing that the checkpoint does not know."""


def check_resumable(spark: SparkSession, output_path: str, checkpoint: str) -> None:
    """Refuses an output folder with a sink log and an empty checkpoint: a new query
    would reuse batch ids the sink has already logged and silently skip their rows."""
    fs, out_log = hadoop_path(spark, f"{output_path.rstrip('/')}/_spark_metadata")
    has_log = fs.exists(out_log) and len(fs.listStatus(out_log)) > 0
    cfs, offsets = hadoop_path(spark, f"{checkpoint.rstrip('/')}/offsets")
    has_offsets = cfs.exists(offsets) and len(cfs.listStatus(offsets)) > 0
    if has_log and not has_offsets:
        raise LandingConflict(f"{output_path} has a sink log but checkpoint {checkpoint} is empty")


def landed_rows(messages: DataFrame, keep_values: bool = True, by_day: bool = False,
                dedupe: bool = False) -> DataFrame:
    """The 14 landed columns of each message; with ``by_day`` first its UTC ``ingest_date``."""
    messages = messages.select(*MESSAGE_POSITION, "timestamp", "value")
    rows = distinct_positions(messages) if dedupe else messages
    if not by_day:
        return land_columns(rows, keep_values)
    return with_profile(rows, keep_values).select(utc_date("timestamp").alias("ingest_date"), *PROFILE_FIELDS)


def start_append(rows: DataFrame, output_path: str, checkpoint: str, trigger: dict | None = None,
                 partition_by: list[str] | None = None, query_name: str | None = None) -> StreamingQuery:
    """Appends a stream's rows to a Parquet folder, in one-second micro-batches by default."""
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", output_path).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "1 second"})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_landing(messages: DataFrame, output_path: str, checkpoint: str, keep_values: bool = True,
                  by_day: bool = False, trigger: dict | None = None, dedupe: bool = True,
                  query_name: str | None = None) -> StreamingQuery:
    """Starts the landing query. ``trigger`` defaults to one-second micro-batches; pass
    ``{"availableNow": True}`` for a backfill that stops when caught up."""
    spark = messages.sparkSession
    check_resumable(spark, output_path, checkpoint)
    rows = landed_rows(messages, keep_values, by_day, dedupe)
    return start_append(rows, output_path, checkpoint, trigger, ["ingest_date"] * by_day, query_name)


def run_to_end(query: StreamingQuery) -> None:
    """Blocks until an ``availableNow`` query has consumed everything and stopped."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()
