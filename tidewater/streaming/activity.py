"""Streaming jobs over parsed messages: first sightings of usernames and hourly activity.

Both write through Spark's Parquet file sink, whose commit log makes each micro-batch
land exactly once across failures and restarts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions import utc_date, utc_hour
from tidewater.schemas import MESSAGE_POSITION
from tidewater.streaming.landing import start_append


def start_sightings(parsed_stream: DataFrame, output_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Lands one narrow row per message with a username. The earliest per username is taken
    when read (``history.first_seen_users``), so it does not depend on the order in which
    messages arrive, and the stream keeps no state."""
    rows = (parsed_stream.filter(F.col("username").isNotNull())
            .select("username", *MESSAGE_POSITION, "timestamp", "email", "nation"))
    return start_append(rows, output_path, checkpoint, trigger)


def start_hourly_activity(parsed_stream: DataFrame, output_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Lands position, hour and username of every message, in folders by UTC date. Late
    messages land in their own hour however late they arrive; nothing is dropped for
    lateness, and hourly figures are aggregated when read (``hourly_activity``)."""
    rows = parsed_stream.select(utc_date("timestamp").alias("day"), *MESSAGE_POSITION,
                                utc_hour("timestamp").alias("hour"), "username")
    return start_append(rows, output_path, checkpoint, trigger, ["day"])


def hourly_activity(landed: DataFrame) -> DataFrame:
    """Messages per topic, UTC hour and username (NULL username kept) from landed rows, of
    which copies count once."""
    return landed.distinct().groupBy("topic", "hour", "username").agg(F.count(F.lit(1)).alias("messages"))
