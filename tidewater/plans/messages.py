"""Consumer-side jobs over the landed profile topic (``topic_messages``)."""

import os

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import history, messages as M, sketches
from tidewater.schemas import MESSAGE_POSITION
from tidewater.plans.streams import replay_topic_from_earliest
from tidewater.sinks.workspace import new_run_dir, stager
from tidewater.sources import read_table


def topic(spark: SparkSession, tables_dir: str, parse_heavy: bool = False) -> DataFrame:
    """The landed topic. Jobs that parse every message without shuffling first pass
    ``parse_heavy`` so a table of few splits is spread over all cores."""
    return read_table(spark, tables_dir, "topic_messages", parse_heavy=parse_heavy)


def distinct_topic(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """One row per message, with only ``columns`` (all seven when none are given); the
    projection comes first so the de-duplication shuffles only what the job reads."""
    msgs = topic(spark, tables_dir)
    if columns:
        msgs = msgs.select(*MESSAGE_POSITION, *[c for c in columns if c not in MESSAGE_POSITION])
    return M.distinct_messages(msgs)


def parsed_messages(spark: SparkSession, tables_dir: str, fields=None, distinct: bool = True) -> DataFrame:
    """Message rows (position, timestamp) with the 14 profile columns, or only ``fields``.

    Values are parsed where they are stored; copies of a message are removed afterwards
    from the few parsed columns a job needs, so raw payloads are never shuffled.
    """
    msgs = topic(spark, tables_dir, parse_heavy=True).select(*MESSAGE_POSITION, "timestamp", "value")
    parsed = M.with_profile(msgs).drop("value")
    if fields is not None:
        parsed = parsed.select(*MESSAGE_POSITION, "timestamp", *fields)
    return M.distinct_messages(parsed) if distinct else parsed


def decode_message_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes as text."""
    return M.decode_message_value(distinct_topic(spark, tables_dir, "value"))


def parse_profile_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 14 typed columns per message."""
    return M.parse_profile_json(distinct_topic(spark, tables_dir, "value"))


def parse_registered_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """`registered_date` as a timestamp per message."""
    return M.parse_registered_date(topic(spark, tables_dir, parse_heavy=True)).distinct()


def quarantine_bad_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lands clean messages as profile rows in ``<output>/landed`` and keeps the others raw, with
    the reason, in ``<output>/quarantine``. Returns the reason of every message, or NULL."""
    output = output or new_run_dir(spark, "quarantine_bad_messages")
    checked = stager(spark, "quarantine_bad_messages")(
        M.with_quarantine_reason(topic(spark, tables_dir, parse_heavy=True)).distinct())
    M.land_columns(checked.where("reason IS NULL")).write.parquet(os.path.join(output, "landed"))
    checked.where("reason IS NOT NULL").write.parquet(os.path.join(output, "quarantine"))
    return checked.select(*MESSAGE_POSITION, "reason")


def message_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean messages and quarantine reasons per UTC day of the message timestamp."""
    checked = M.with_quarantine_reason(topic(spark, tables_dir, parse_heavy=True))
    return M.message_quality_by_day(checked.select(*MESSAGE_POSITION, "timestamp", "reason").distinct())


def unknown_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys the schema ignores, with message counts."""
    return M.unknown_payload_keys(topic(spark, tables_dir, parse_heavy=True))


def message_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, null values and payload bytes."""
    return M.message_size_stats(topic(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads delivered more than once."""
    return M.duplicate_payloads(distinct_topic(spark, tables_dir, "timestamp", "value"))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: messages, offset span, gaps and time range."""
    return M.delivery_report(distinct_topic(spark, tables_dir, "timestamp"))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages older than one logged before them in their partition."""
    stage = stager(spark, "late_messages")
    return M.late_messages(stage(distinct_topic(spark, tables_dir, "timestamp")))


def sample_messages_per_partition(spark: SparkSession, tables_dir: str,
                                  fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample chosen by position."""
    return M.sample_messages(topic(spark, tables_dir), fraction, seed)


def approx_distinct_users_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: exact messages and an HLL estimate of users."""
    return sketches.approx_distinct_users_per_day(parsed_messages(spark, tables_dir, ["username"]))


def heavy_hitter_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames with a large share of messages, from bounded summaries."""
    return sketches.heavy_hitters(parsed_messages(spark, tables_dir, ["username"]), "username")


def latest_profile_per_username(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest profile per username."""
    return history.latest_profile_per_username(parsed_messages(spark, tables_dir, distinct=False))


def profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each username's contact and address history as dated versions."""
    tracked = parsed_messages(spark, tables_dir, ["username", *history.TRACKED_FIELDS])
    return history.profile_versions(tracked, stager(spark, "profile_versions"))


def store_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic username as new, changed or unchanged against the store."""
    return history.store_change_summary(read_table(spark, tables_dir, "profile_store"),
                                        latest_profile_per_username(spark, tables_dir))


def dedup_within_10_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic, read as a stream, without payloads repeated within 10 minutes."""
    return history.drop_resends(replay_topic_from_earliest(spark, tables_dir), 600)


# Reference SQL (DuckDB, tables as views under their names) for jobs SQL can state exactly.

# One row per message position, then per-partition delivery figures.
DELIVERY_REPORT_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM m GROUP BY topic, "partition"
"""

MESSAGE_SIZE_STATS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages)
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS total_bytes,
       min(octet_length(value)) AS min_bytes, max(octet_length(value)) AS max_bytes,
       avg(octet_length(value)) AS avg_bytes
FROM m GROUP BY topic, "partition"
"""

DUPLICATE_PAYLOADS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages)
SELECT value, count(*) AS copies, count(DISTINCT (topic, "partition")) AS partitions,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM m WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
l AS (SELECT *, max(epoch_us("timestamp")) OVER (
          PARTITION BY topic, "partition" ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp") AS lag_us
      FROM m)
SELECT topic, "partition", "offset", "timestamp", lag_us FROM l WHERE lag_us > 60000000
"""

DEDUP_WITHIN_10_MINUTES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages),
p AS (SELECT *, lag("timestamp") OVER (
          PARTITION BY value ORDER BY "timestamp", topic, "partition", "offset") AS prev
      FROM m WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", "timestamp", value FROM p
WHERE prev IS NULL OR "timestamp" - prev > INTERVAL 10 MINUTE
UNION ALL
SELECT topic, "partition", "offset", "timestamp", value FROM m WHERE value IS NULL
"""
