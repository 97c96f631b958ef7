"""Batch table writes: atomically replaced versions, compaction and CSV export.

A versioned table is a folder of immutable version folders plus a commit log of tiny
files ``_commits/<n>``, each naming the version it makes current. A commit file is
written under another name and then renamed, which fails if the number is taken. So two
writers cannot both commit number n, and readers see the old version or the new one, never a
mix of files. This needs a store with atomic renames, such as HDFS or a local disk; on plain
object stores, use one writer at a time.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewater.sinks.workspace import hadoop_path


def _commits(spark: SparkSession, root: str):
    fs, p = hadoop_path(spark, os.path.join(root, "_commits"))
    if not fs.exists(p):
        return fs, p, []
    return fs, p, sorted(int(s.getPath().getName()) for s in fs.listStatus(p)
                         if s.getPath().getName().isdigit())


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version of the table at ``root``, or None."""
    fs, p, numbers = _commits(spark, root)
    if not numbers:
        return None
    stream = fs.open(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, str(numbers[-1])))
    try:
        name = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()
    return os.path.join(root, name)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root))


def replace_table(df: DataFrame, root: str) -> str:
    """Writes ``df`` as a new version of the table at ``root`` and makes it current
    atomically. Rerunning with the same input gives a table with the same rows."""
    spark = df.sparkSession
    name = f"v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(os.path.join(root, name))
    fs, folder, numbers = _commits(spark, root)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    draft = hadoop.Path(folder, f"{name}.draft")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(name.encode("utf-8")))
    finally:
        stream.close()
    keep_existing = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(draft), fs.makeQualified(hadoop.Path(folder, str(numbers[-1] + 1 if numbers else 0))),
                 keep_existing)
    return os.path.join(root, name)


def compact(spark: SparkSession, source: str, root: str, target_file_bytes: int = 128 << 20) -> str:
    """Rewrites the Parquet files of ``source`` into files of about ``target_file_bytes`` as a new
    version of ``root``. The scan packs small files into splits of that size and each split is
    written as one file, so no row is shuffled, changed or dropped."""
    session = spark.newSession()
    for key, value in {"maxPartitionBytes": target_file_bytes, "openCostInBytes": 0, "minPartitionNum": 1}.items():
        session.conf.set(f"spark.sql.files.{key}", str(value))
    return replace_table(session.read.parquet(source), root)


CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "escape": '"', "timeZone": "UTC",
               "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; timestamps as ISO-8601 UTC text. Values are written exactly, edge
    white space included. NULL is written as ``\\N``, so the empty string stays apart from it."""
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads an export back exactly."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
