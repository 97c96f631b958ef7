"""Parquet tables laid out as ``<tables_dir>/<name>.parquet``."""

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """A scan with fewer splits than the session has cores, spread round robin over all
    cores, so CPU-heavy work after it (JSON parsing) is not stuck on a few tasks. Large
    inputs already have more splits than cores and are returned as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str, parse_heavy: bool = False) -> DataFrame:
    """Batch read of one table. Column pruning and filters reach the Parquet scan.
    ``parse_heavy`` spreads a table of few splits over all cores (see ``spread``)."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return spread(df) if parse_heavy else df
