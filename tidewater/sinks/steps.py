"""Tables written in steps by jobs that may be stopped and started again."""

from pyspark.sql import DataFrame, SparkSession

from tidewater.sinks.workspace import hadoop_path


def finished(spark: SparkSession, step: str) -> str | None:
    """The folder in which the table of a step was completed, or None."""
    fs, folder = hadoop_path(spark, step)
    attempts = [str(a.getPath()) for a in fs.listStatus(folder)] if fs.exists(folder) else []
    return next((a for a in sorted(attempts) if fs.exists(hadoop_path(spark, f"{a}/_SUCCESS")[1])), None)


def write_step(rows: DataFrame, step: str) -> str:
    """Writes the table of a step and returns its folder. What a broken attempt left behind stays where
    it is and is passed over."""
    fs, folder = hadoop_path(rows.sparkSession, step)
    attempt = f"{step}/attempt-{len(fs.listStatus(folder)) if fs.exists(folder) else 0:06d}"
    rows.write.parquet(attempt)
    return attempt
