"""Publishing message values to a topic.

``write_kafka`` is the production sink: value only, no key, failures fail the job
(Spark's Kafka sink is at-least-once). ``write_topic_files`` lands the same rows in the
Kafka source column layout as Parquet, for offline runs and tests; its partition is a
hash of the value and its offsets go on from the greatest one in the partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sinks.workspace import hadoop_path


def kafka_writer_options(bootstrap_servers: str, topic: str, client_id: str = "profile-producer",
                         **extra) -> dict:
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic,
            "kafka.client.id": client_id}
    opts.update({k if k.startswith("kafka.") else f"kafka.{k}": str(v) for k, v in extra.items()})
    return opts


def topic_partition(value, partitions: int):
    """The partition of a keyless message, by a hash of its value."""
    return F.pmod(F.xxhash64(value), F.lit(partitions)).cast("int")


def write_kafka(values: DataFrame, bootstrap_servers: str, topic: str, partitions: int, **extra) -> None:
    """Batch write of the ``value`` column (string or binary) as keyless messages, spread over
    the topic's ``partitions``."""
    value = F.col("value").cast("binary")
    values.select(value.alias("value"), topic_partition(value, partitions).alias("partition")) \
        .write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic, **extra)).save()


def as_topic_rows(values: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Message values in the Kafka source layout, spread over ``partitions``."""
    value = F.col("value").cast("binary")
    return values.select(
        F.lit(None).cast("binary").alias("key"),
        value.alias("value"),
        F.lit(topic).alias("topic"),
        topic_partition(value, partitions).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def append_topic_files(values: DataFrame, path: str, topic: str, partitions: int = 6) -> DataFrame:
    """Appends the values to a Parquet topic folder and returns the rows that this added."""
    rows = as_topic_rows(values, topic, partitions)
    fs, folder = hadoop_path(values.sparkSession, path)
    last = None
    if fs.exists(folder):
        last = (values.sparkSession.read.parquet(path).groupBy("partition")
                .agg((F.max("offset") + 1).alias("_next")))
        rows = (rows.join(last, "partition", "left")
                .withColumn("offset", F.col("offset") + F.coalesce("_next", F.lit(0))).select(*rows.columns))
    rows.write.mode("append").parquet(path)
    landed = values.sparkSession.read.parquet(path)
    if last is None:
        return landed
    return (landed.join(last, "partition", "left").where("offset >= coalesce(_next, 0)")
            .select(*landed.columns))


def write_topic_files(values: DataFrame, path: str, topic: str, partitions: int = 6) -> DataFrame:
    """Appends the values to a Parquet topic folder and returns the whole topic."""
    append_topic_files(values, path, topic, partitions)
    return values.sparkSession.read.parquet(path)
