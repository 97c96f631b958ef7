"""Asking an API again for what failed, with growing pauses, instead of repeating a whole run.

All requests of a try go out together, spread over the cluster. Each try is a step of its own, so a
job that is started again goes on with the try that was not completed.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.responses import with_envelope
from tidewater.sinks.steps import finished, write_step
from tidewater.sources.http import fetch_responses


def over_http(requests: DataFrame, try_number: int) -> DataFrame:
    return fetch_responses(requests)


def fetch_with_retries(requests: DataFrame, root: str, ask=over_http, max_tries: int = 4, first_pause: int = 5,
                       sleep=time.sleep) -> DataFrame:
    """Asks for every request (``request_id``, ``url``) until its answer holds a profile or it was tried
    ``max_tries`` times. Every pause is twice the one before it.

    ``ask(requests, try_number)`` returns an answer per request: ``request_id``, ``status``, ``body``,
    ``error`` and any columns of its own. All answers are kept under ``root``. Returns the last one of each
    request with ``reason`` (NULL when accepted, else why not), ``tries`` and ``paused_s``."""
    spark, pending = requests.sparkSession, requests
    for n in range(1, max_tries + 1):
        step = f"{root}/try={n}"
        done = finished(spark, step)
        if done is None:
            if n > 1:
                sleep(first_pause * 2 ** (n - 2))
            settled = F.col("reason").isNull() | F.lit(n == max_tries)
            answers = with_envelope(ask(pending, n)).drop("results").withColumns({
                "tries": F.lit(n), "paused_s": F.lit(first_pause * (2 ** (n - 1) - 1)).cast("long"), "settled": settled})
            done = write_step(answers, step)
        failed = spark.read.parquet(done).where("NOT settled").select("request_id")
        if failed.isEmpty():
            break
        pending = requests.join(failed, "request_id", "left_semi")
    return last_answers(spark, root)


def last_answers(spark: SparkSession, root: str) -> DataFrame:
    """The answer that settled each request: accepted, or rejected after the last try."""
    rows, n = None, 1
    while done := finished(spark, f"{root}/try={n}"):
        answers = spark.read.parquet(done).where("settled").drop("settled")
        rows, n = answers if rows is None else rows.unionByName(answers), n + 1
    return rows


def write_outcomes(answers: DataFrame, output: str) -> None:
    """Lands accepted answers and writes the rest to a reject table beside them."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    answers.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(output)
