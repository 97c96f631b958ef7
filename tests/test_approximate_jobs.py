"""Approximate jobs on the sf0.01 tables against exact counts computed with Spark."""

import math

from pyspark.sql import functions as F
from tidewater.plans import messages


def exact_parsed(spark, sf001):
    return messages.parsed_messages(spark, sf001, ["username"])


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    exact = {r.username: r.n for r in exact_parsed(spark, sf001).filter(F.col("username").isNotNull())
             .groupBy("username").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(exact.values())
    got = {r.username: r.messages_approx for r in messages.heavy_hitter_usernames(spark, sf001).collect()}
    assert all(u in got for u, n in exact.items() if n >= 0.005 * total)
    assert all(u not in got for u, n in exact.items() if n < 0.004 * total)
    assert all(abs(est - exact[u]) <= 0.001 * total for u, est in got.items())


def test_sample_sizes_per_partition(spark, sf001):
    counts = {(r.topic, r.partition): r.n for r in messages.distinct_topic(spark, sf001)
              .groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = messages.sample_messages_per_partition(spark, sf001).collect()
    assert len({(r.topic, r.partition, r.offset) for r in sample}) == len(sample)
    for key, n in counts.items():
        k = sum(1 for r in sample if (r.topic, r.partition) == key)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
