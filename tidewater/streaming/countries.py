"""A live count of users per country.

Every user counts in the country of their newest message. The stream remembers that message's place
and country for each user, and passes on only changes: one user less here, one more there. Each
micro-batch adds its changes to the counts of the one before it.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tidewater.operators.profiles import country_lookup, with_nation_key
from tidewater.schemas import MESSAGE_POSITION
from tidewater.sinks.steps import finished, write_step
from tidewater.sinks.workspace import hadoop_path
from tidewater.streaming.sessions import use_rocksdb

# Functions of this module run on executors, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AGE = ["at", "topic", "partition", "offset"]
MESSAGE = ["username", *AGE, "iso2"]

# Users are remembered in this many entries of the state. One entry for each user would cost a call of
# the stream's Python code per user; with few entries, a small micro-batch would rewrite most of the state.
BLOCKS = 1 << 14


def country_of_messages(parsed: DataFrame, countries: DataFrame) -> DataFrame:
    """Username, time (in microseconds), position and country code of every message with a username."""
    keyed = with_nation_key(parsed.where("username IS NOT NULL"), "_nation_key")
    return keyed.join(country_lookup(countries), "_nation_key", "left").select(
        "username", F.unix_micros("timestamp").alias("at"), *MESSAGE_POSITION, "iso2")


def newest_per_user(messages: pd.DataFrame) -> pd.DataFrame:
    """One message per user; of copies, the last row."""
    return messages.sort_values(AGE, kind="stable").drop_duplicates("username", keep="last")


def newest_of_batches(batches):
    """Leaves one message per user of each batch, so that a busy account sends few rows to its task."""
    return map(newest_per_user, batches)


class CountryChanges(StatefulProcessor):
    """Remembers the newest message of every user of a block; a newer one takes its place in the counts."""

    def init(self, handle) -> None:
        self.newest = handle.getValueState("newest", "username array<string>, at array<bigint>, topic array<string>, "
                                           "partition array<int>, offset array<bigint>, iso2 array<string>")

    def handleInputRows(self, key, rows, timer_values):
        known = pd.DataFrame(dict(zip(MESSAGE, self.newest.get() or [[]] * len(MESSAGE))), dtype=object) \
            .astype({"at": "int64", "partition": "int32", "offset": "int64"})
        newest = known
        for batch in rows:
            # A copy of a known message comes first and so changes nothing.
            newest = newest_per_user(pd.concat([batch[MESSAGE], newest]))
        changes = pd.concat([known.assign(users=-1), newest.assign(users=1)]).drop_duplicates(MESSAGE, keep=False)
        if len(changes):
            countries = [code if isinstance(code, str) else None for code in newest["iso2"]]
            self.newest.update((*(newest[c].tolist() for c in MESSAGE[:-1]), countries))
            yield changes[["iso2", "at", "users"]].rename(columns={"at": "newest_at"})

    def close(self) -> None:
        pass


def start_country_counts(placed: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keeps the counts under ``root`` up to date with a stream of ``country_of_messages``. They are held
    by country and time of a user's newest message, so that ``newest_at`` can fall when users move."""
    use_rocksdb(placed.sparkSession)
    newest = placed.mapInPandas(newest_of_batches, placed.schema)
    blocks = newest.withColumn("block", F.expr(f"pmod(xxhash64(username), {BLOCKS})"))
    changes = blocks.groupBy("block").transformWithStateInPandas(
        CountryChanges(), "iso2 string, newest_at long, users long", outputMode="Update", timeMode="None")

    def count(batch: DataFrame, batch_id: int) -> None:
        step = f"{root}/batch={batch_id}"
        if finished(batch.sparkSession, step):
            return
        if batch_id:
            batch = batch.unionByName(batch.sparkSession.read.parquet(finished(batch.sparkSession, f"{root}/batch={batch_id - 1}")))
        write_step(batch.groupBy("iso2", "newest_at").agg(F.sum("users").alias("users")).where("users != 0"), step)

    return (changes.writeStream.foreachBatch(count).outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Users per country after the last completed micro-batch, and the time of their newest message."""
    fs, folder = hadoop_path(spark, root)
    batches = sorted((int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(folder)), reverse=True)
    last = next(filter(None, (finished(spark, f"{root}/batch={n}") for n in batches)))
    return spark.read.parquet(last).groupBy("iso2").agg(
        F.sum("users").alias("users"), F.timestamp_micros(F.max("newest_at")).alias("newest_at"))
