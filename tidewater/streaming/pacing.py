"""The producer's pacing: at most ``budget`` requests per run, ``pause`` seconds apart,
one run every ``interval``, one run at a time.

``paced_requests`` is the request stream for a run: Spark's ``rate-micro-batch``
source emits one row per trigger, a processing-time trigger of ``pause`` spaces them,
and a filter on the row number enforces the budget. ``fetch_run`` fetches and lands them.
``schedule_audit`` checks landed runs against the same rules.
"""

import threading
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.http import fetch_responses

BUDGET = 12
PAUSE_SECONDS = 10


def paced_requests(spark: SparkSession, url: str, budget: int = BUDGET, run_id: str = "manual",
                   start_ms: int | None = None, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Streaming rows (request_id, run_id, seq, requested_at, url), one per micro-batch;
    ``requested_at`` is the planned time, ``start_ms`` plus ``pause_seconds`` per batch."""
    rate = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1)
            .option("numPartitions", 1)
            .option("startTimestamp", int(time.time() * 1000) if start_ms is None else start_ms)
            .option("advanceMillisPerBatch", pause_seconds * 1000).load())
    return (rate.filter(F.col("value") < budget)
            .select(F.col("value").alias("request_id"), F.lit(run_id).alias("run_id"),
                    F.col("value").cast("int").alias("seq"), F.col("timestamp").alias("requested_at"),
                    F.lit(url).alias("url")))


def fetch_run(spark: SparkSession, urls: list[str], output: str, checkpoint: str, make_fetch=None,
              budget: int = BUDGET, pause_seconds: float = PAUSE_SECONDS) -> DataFrame:
    """Makes one run of ``budget`` requests, taking the URLs in turn, and returns the landed
    responses. Every micro-batch holds one request and lands its response in a folder of its own,
    so a batch that is repeated after a failure replaces what it had written."""
    finished = threading.Event()

    def fetch_and_land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", F.element_at(F.array(*map(F.lit, urls)),
                                                       (F.col("seq") % len(urls) + 1).cast("int")).alias("url"))
        landed = fetch_responses(rows, make_fetch, partitions=1)
        landed.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        if batch_id >= budget - 1:
            finished.set()

    query = (paced_requests(spark, "", budget, pause_seconds=1).writeStream.foreachBatch(fetch_and_land)
             .option("checkpointLocation", checkpoint)
             .trigger(processingTime=f"{int(pause_seconds * 1000)} milliseconds").start())
    while not finished.wait(0.05) and query.isActive:
        pass
    query.stop()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(output).drop("batch")


def schedule_audit(responses: DataFrame, budget: int = BUDGET, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Per producer run: its time span, tries, the requests of its largest try, the least pause
    between two requests of a try, whether it overlapped another run of the producer, and whether
    it kept to the schedule's limits (one retry, ``budget`` requests, ``pause_seconds`` apart)."""
    run, one_try = ["producer", "run_id"], ["producer", "run_id", "try_number"]
    requests = responses.select("request_id", *one_try, "requested_at").distinct()
    in_order = Window.partitionBy(*one_try).orderBy("requested_at", "request_id")
    gap = F.unix_micros("requested_at") - F.unix_micros(F.lag("requested_at").over(in_order))
    tries = requests.withColumn("_gap", gap).groupBy(*one_try).agg(
        F.count(F.lit(1)).alias("n"), F.min("_gap").alias("gap"),
        F.min("requested_at").alias("a"), F.max("requested_at").alias("b"))
    runs = tries.groupBy(*run).agg(
        F.min("a").alias("started_at"), F.max("b").alias("ended_at"), F.count(F.lit(1)).alias("tries"),
        F.max("n").alias("most_requests"), F.min("gap").alias("min_gap_us"))
    by_start = Window.partitionBy("producer").orderBy("started_at", "run_id")
    earlier = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    overlapped = F.coalesce(earlier >= F.col("started_at"), F.lit(False)) | F.coalesce(
        F.lead("started_at").over(by_start) <= F.col("ended_at"), F.lit(False))
    within = (F.col("tries") <= 2) & (F.col("most_requests") <= budget) & ~F.col("overlapped") & F.coalesce(
        F.col("min_gap_us") >= pause_seconds * 1_000_000, F.lit(True))
    return runs.withColumn("overlapped", overlapped).withColumn("within_limits", within)
