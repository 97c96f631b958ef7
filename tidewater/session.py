"""Session settings the jobs are written for.

The jobs leave physical choices to Spark, so these settings carry the tuning:
adaptive execution re-plans joins and partition counts from real sizes, splits skewed
join partitions, and coalesces small shuffle partitions; streaming state lives in
RocksDB so it can exceed executor memory.
"""

from pyspark.sql import SparkSession


def cluster_settings(shuffle_partitions: int = 4000, file_split_bytes: int = 256 << 20) -> dict:
    """Settings for large inputs on many executors. ``shuffle_partitions`` is the
    starting count before adaptive coalescing: aim for partitions of about 128-256 MB
    of shuffle data at the largest stage (for example 4000 for about 1 TB)."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": str(file_split_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def build_session(app_name: str, checkpoint_dir: str, extra: dict | None = None) -> SparkSession:
    """A session with ``cluster_settings`` and the shared checkpoint folder."""
    builder = SparkSession.builder.appName(app_name).config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in {**cluster_settings(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
