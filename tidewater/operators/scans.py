"""Ordered scans (running max, running sum, previous row) that survive hot keys.

A plain window partitioned by a key sorts every row of that key in one task, so one
key holding a third of the data would pin a third of the job to one core. These
helpers split each key's ordered rows into buckets of a column that grows with the
order (a time slice or an offset range):

1. a window per (key, bucket) handles rows inside a bucket;
2. a partial aggregate per (key, bucket) is scanned in bucket order to carry the
   state of all earlier buckets, which is small (one row per bucket);
3. an equi-join on (key, bucket) combines the two. The big side is already
   partitioned by (key, bucket) for step 1, so the join adds no second shuffle of it.

The bucket column must be non-decreasing in the order. The input is read twice, for the rows
and for the per-bucket aggregate; callers whose input is costly to compute stage it first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_max(df: DataFrame, keys, bucket: str, order, value: str, out: str) -> DataFrame:
    """Adds ``out``: the greatest ``value`` over earlier rows of the same key (NULL first)."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn("_in_bucket", F.max(value).over(inner))
    per_bucket = rows.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, bucket, F.max("_bucket_max").over(before).alias("_before"))
    return (rows.join(carried, [*keys, bucket], "left")
            .withColumn(out, F.greatest("_in_bucket", "_before"))
            .drop("_in_bucket", "_before"))


def with_running_sum(df: DataFrame, keys, bucket: str, order, value: str, out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over this and all earlier rows of the same key."""
    inner = Window.partitionBy(*keys, bucket).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, 0)
    rows = df.withColumn("_in_bucket", F.sum(value).over(inner))
    per_bucket = rows.groupBy(*keys, bucket).agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, bucket,
                                F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_before"))
    return (rows.join(carried, [*keys, bucket], "left")
            .withColumn(out, F.col("_in_bucket") + F.col("_before"))
            .drop("_in_bucket", "_before"))


def with_previous(df: DataFrame, keys, bucket: str, order, carry, out: str) -> DataFrame:
    """Adds ``out``: a struct of the ``carry`` columns (and the order columns) of the
    previous row of the same key in ``order``; NULL for a key's first row."""
    fields = list(dict.fromkeys([*order, *carry]))
    row = F.struct(*[F.col(c) for c in fields])
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = df.withColumn("_in_bucket", F.lag(row).over(inner))
    per_bucket = rows.groupBy(*keys, bucket).agg(F.max(row).alias("_last"))
    before = Window.partitionBy(*keys).orderBy(bucket)
    carried = per_bucket.select(*keys, bucket, F.lag("_last").over(before).alias("_before"))
    return (rows.join(carried, [*keys, bucket], "left")
            .withColumn(out, F.coalesce("_in_bucket", "_before"))
            .drop("_in_bucket", "_before"))


def with_run_numbers(df: DataFrame, keys, bucket: str, order, fields, out: str) -> DataFrame:
    """Adds ``out``: the number (from 1) of the run each row belongs to, where a run is a
    maximal sequence of consecutive rows of a key with equal ``fields`` (NULL equal to
    NULL), in ``order``.

    One bucketed pass: inside a bucket a window compares each row with the one before it
    and counts run starts; across buckets a small per-bucket table carries the last row
    and the number of runs started so far.
    """
    cols = list(fields)
    cols_struct = F.struct(*[F.col(c) for c in cols])
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    prev = F.lag(cols_struct).over(inner)
    same_as_prev = F.lit(True)
    for c in cols:
        same_as_prev = same_as_prev & prev[c].eqNullSafe(F.col(c))
    rows = (df.withColumn("_has_prev", prev.isNotNull())
            .withColumn("_inner_start", F.when(F.col("_has_prev") & ~same_as_prev, 1).otherwise(0)))
    edge = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in cols])
    per_bucket = rows.groupBy(*keys, bucket).agg(
        F.min(edge).alias("_first"), F.max(edge).alias("_last"), F.sum("_inner_start").alias("_inner_starts"))
    before = Window.partitionBy(*keys).orderBy(bucket)
    prev_last = F.lag("_last").over(before)
    first_same = F.lit(True)
    for c in cols:
        first_same = first_same & prev_last[c].eqNullSafe(F.col("_first")[c])
    first_starts = F.when(prev_last.isNull() | ~first_same, 1).otherwise(0)
    carried = (per_bucket.withColumn("_first_start", first_starts)
               .withColumn("_bucket_starts", F.col("_inner_starts") + F.col("_first_start"))
               .withColumn("_before", F.coalesce(
                   F.sum("_bucket_starts").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .select(*keys, bucket, "_first_start", "_before"))
    start = F.when(~F.col("_has_prev"), F.col("_first_start")).otherwise(F.col("_inner_start"))
    joined = rows.join(carried, [*keys, bucket], "left").withColumn("_start", start)
    running = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (joined.withColumn(out, F.col("_before") + F.sum("_start").over(running))
            .drop("_has_prev", "_inner_start", "_first_start", "_before", "_start"))
