"""Retries of failed requests against a scripted API. Its answers are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tidewater.sources.retries import fetch_with_retries, write_outcomes

GOOD = '{"results":[{"email":"a@example.org"}]}'


def test_requests_are_tried_until_they_succeed_or_run_out(spark, scratch):
    requests = spark.createDataFrame([(i, f"u{i}") for i in range(8)], "request_id long, url string")
    asked, pauses, broken = [], [], {3}

    def ask(pending, n):  # request i succeeds at try i
        asked.append((n, sorted(r.request_id for r in pending.collect())))
        if n in broken:
            raise ConnectionError("the job is stopped")
        ok = F.col("request_id") <= n
        return pending.select("request_id", F.when(ok, 200).otherwise(503).alias("status"), F.when(ok, GOOD).alias("body"),
                              F.lit(None).cast("string").alias("error"))

    with pytest.raises(ConnectionError):
        fetch_with_retries(requests, f"{scratch}/tries", ask, sleep=pauses.append)
    broken.clear()
    got = fetch_with_retries(requests, f"{scratch}/tries", ask, sleep=pauses.append)
    expected = {i: (max(i, 1), 5 * (2 ** (max(i, 1) - 1) - 1), None) for i in range(5)} | {
        i: (4, 35, "http_status") for i in range(5, 8)}
    assert {r.request_id: (r.tries, r.paused_s, r.reason) for r in got.collect()} == expected
    # Settled requests are not asked for again, after a restart either.
    assert asked == [(1, [*range(8)]), (2, [*range(2, 8)]), (3, [*range(3, 8)]), (3, [*range(3, 8)]), (4, [*range(4, 8)])]
    assert pauses == [5, 10, 10, 20]
    write_outcomes(got, f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").where("outcome = 'rejected'").count() == 3
