"""Where jobs keep checkpoints, staged tables and landings.

The shared folder comes from the session's ``spark.checkpoint.dir``, the folder the
cluster names for checkpoints, so every executor can reach it. Only a local-mode
session (tests, a laptop) without that setting gets a private folder of its own.
"""

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    own = tempfile.mkdtemp(prefix="tidewater-")
    spark.sparkContext.setCheckpointDir(own)
    return own


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "tidewater", job, uuid.uuid4().hex)


def hadoop_path(spark: SparkSession, path: str):
    """(FileSystem, Path) of a path on any Hadoop-supported store."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def total_bytes(spark: SparkSession, path: str) -> int:
    fs, p = hadoop_path(spark, path)
    return int(fs.getContentSummary(p).getLength())


def stager(spark: SparkSession, job: str):
    """A function that writes a DataFrame to a new Parquet folder of this run and
    returns it read back.

    Jobs whose plan reads one input in several branches (an ordered scan needs a
    window branch and an aggregate branch) stage that input once, so the upstream scan,
    de-duplication and JSON parsing run once, and a lost executor only costs the
    staged files it was writing, not the lineage back to the source.
    """
    root = new_run_dir(spark, job)
    count = iter(range(1 << 30))

    def stage(df):
        path = os.path.join(root, f"stage-{next(count)}")
        df.write.parquet(path)
        return spark.read.parquet(path)
    return stage
