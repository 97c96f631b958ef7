"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles."""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions import utc_date, utc_hour

# Functions of this module run on executors (mapInPandas). They are pickled by value,
# so executors need pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

def approx_distinct_users_per_day(parsed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact messages and an HLL estimate of distinct usernames per UTC day.

    ``parsed`` holds one row per message. HLL sketches are merged map-side; with
    ``lg_config_k`` 14 the relative standard error is about 0.8%, and small days are
    counted exactly by the sketch's list mode.
    """
    return (parsed.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_config_k)).alias("users_approx")))


def _misra_gries(counters: int, column: str):
    """Per-partition Misra-Gries summary with at most ``counters`` entries, plus one row
    with a NULL value holding the number of non-null values the partition saw.

    Each entry under-counts its item by at most n / (counters + 1), where n is the
    number of items the partition saw; summaries of partitions add up with the same
    bound over the whole input (Agarwal et al., "Mergeable summaries", 2012).
    """
    def summarize(batches):
        summary = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            values = batch[column].dropna()
            seen += len(values)
            summary = summary.add(values.value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({column: [None] + [str(v) for v in summary.index],
                            "estimate": [seen] + [int(c) for c in summary.values]})
    return summarize


def heavy_hitters(rows: DataFrame, column: str, share: float = 0.005, counters: int = 1000) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of the non-null rows.

    One pass builds a Misra-Gries summary per partition (at most ``counters`` values
    each, so memory does not grow with the data) and counts the partition's values;
    summaries are summed by value in a small shuffle. An estimate is low by at most
    N / (counters + 1), so every value at or above ``share`` is reported and values below
    ``share - 1 / (counters + 1)`` are not. ``messages_approx`` is that estimate.
    """
    slack = 1.0 / (counters + 1)
    summaries = rows.select(column).mapInPandas(
        _misra_gries(counters, column), f"{column} string, estimate long")
    merged = summaries.groupBy(column).agg(F.sum("estimate").alias("messages_approx"))
    # One row: N, the number of non-null values. Joined by broadcast on a constant key.
    total = merged.filter(F.col(column).isNull()).select(F.col("messages_approx").alias("_n"), F.lit(1).alias("_one"))
    return (merged.filter(F.col(column).isNotNull()).withColumn("_one", F.lit(1))
            .join(F.broadcast(total), "_one")
            .filter(F.col("messages_approx") >= F.col("_n") * (share - slack))
            .select(column, F.col("messages_approx").cast("bigint")))


def fetch_latency_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour: exact request count and approximate p50, p95, p99 of elapsed_ms."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (responses.filter(F.col("elapsed_ms").isNotNull())
            .groupBy(utc_hour("requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), q.alias("_q"))
            .select("hour", "requests", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
