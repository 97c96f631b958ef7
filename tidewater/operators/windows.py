"""Event-time windows over hourly activity (topic, hour, username, messages)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000


def _hour_index(c: str = "hour"):
    return F.floor(F.unix_micros(c) / _HOUR_US).cast("bigint")


def _hour_start(i):
    return F.timestamp_micros(i * _HOUR_US)


def hourly_message_counts(activity: DataFrame) -> DataFrame:
    """Messages and distinct non-null usernames per topic and whole UTC hour."""
    return (activity.groupBy("topic", "hour")
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.count_distinct("username").alias("users"))
            .select("topic", F.col("hour").alias("window_start"),
                    (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "messages", "users"))


def sliding_window_users(activity: DataFrame, length_hours: int = 24) -> DataFrame:
    """Messages and distinct usernames in windows of ``length_hours`` that start at
    every whole UTC hour, over all topics.

    A user active in hour h is in the windows starting h - length + 1 .. h. Per user,
    overlapping spans merge into islands, and each island adds +1 at its first window
    and -1 after its last; a running sum over window starts gives the users. Only
    tables with one row per hour (bounded by the time span, not the data) are scanned
    without a partition key.
    """
    span = length_hours - 1
    hours = activity.withColumn("_h", _hour_index())
    per_hour = hours.groupBy("_h").agg(F.sum("messages").alias("_m"))
    in_window = Window.orderBy("_h").rangeBetween(0, span)
    starts = (per_hour.select(F.explode(F.sequence(F.col("_h") - span, F.col("_h"))).alias("_h"))
              .distinct())
    msgs = (per_hour.unionByName(starts.withColumn("_m", F.lit(0).cast("bigint")), allowMissingColumns=True)
            .groupBy("_h").agg(F.sum("_m").alias("_m"))
            .withColumn("messages", F.sum("_m").over(in_window))
            .filter(F.col("messages") > 0).select("_h", "messages"))

    user_hours = hours.filter(F.col("username").isNotNull()).select("username", "_h").distinct()
    by_user = Window.partitionBy("username").orderBy("_h")
    islands = (user_hours
               .withColumn("_new", F.when(F.col("_h") - F.lag("_h").over(by_user) <= length_hours, 0).otherwise(1))
               .withColumn("_island", F.sum("_new").over(by_user))
               .groupBy("username", "_island")
               .agg(F.min("_h").alias("_first"), F.max("_h").alias("_last")))
    deltas = (islands.select((F.col("_first") - span).alias("_h"), F.lit(1).alias("_d"))
              .unionByName(islands.select((F.col("_last") + 1).alias("_h"), F.lit(-1).alias("_d")))
              .groupBy("_h").agg(F.sum("_d").alias("_d")))
    running = Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)
    users = (msgs.select("_h").withColumn("_d", F.lit(0).cast("bigint"))
             .unionByName(deltas.select("_h", F.col("_d").cast("bigint")))
             .groupBy("_h").agg(F.sum("_d").alias("_d"))
             .withColumn("users", F.sum("_d").over(running)).select("_h", "users"))
    return (msgs.join(users, "_h")
            .select(_hour_start(F.col("_h")).alias("window_start"),
                    _hour_start(F.col("_h") + length_hours).alias("window_end"),
                    F.col("messages").cast("bigint"), F.col("users").cast("bigint")))
