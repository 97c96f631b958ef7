"""Jobs that answer requests about people's data, over all three places where it is kept."""

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import utf8_text
from tidewater.operators import privacy as P
from tidewater.operators.messages import with_profile
from tidewater.plans.responses import typed_results
from tidewater.schemas import MESSAGE_POSITION, PROFILE_FIELDS
from tidewater.sinks.workspace import new_run_dir
from tidewater.sources import read_table
from tidewater.sources.tables import table_path

PEOPLE = ("probe.monitor",)
PSEUDONYM_KEY = "change-me"


def erase_people(spark: SparkSession, tables_dir: str, usernames=PEOPLE, output: str | None = None) -> DataFrame:
    """Writes the three tables without the people named to the tables folder ``output``, which must not
    hold them yet. Readers move there once all three are complete, so none sees half of an erasure.
    Returns per table its rows and how many were removed or emptied."""
    usernames = list(usernames)
    if not all(usernames):
        raise ValueError("an empty username would be found in every text")
    output = output or new_run_dir(spark, "erase_people")
    named = F.coalesce(F.col("username").isin(usernames), F.lit(False))
    marked = {
        "api_responses": P.erase_from_responses(read_table(spark, tables_dir, "api_responses", True), usernames),
        "topic_messages": P.erase_from_messages(read_table(spark, tables_dir, "topic_messages", True), usernames),
        "profile_store": read_table(spark, tables_dir, "profile_store").withColumn("erased", named),
    }
    report = []
    for name, rows in marked.items():
        counts = Observation(f"erased from {name}")
        rows = rows.observe(counts, F.count("*").alias("rows"), F.count_if("erased").alias("erased"))
        kept = rows.where("NOT erased") if name == "profile_store" else rows
        kept.drop("erased").write.parquet(table_path(output, name))
        report.append((name, counts.get["rows"], counts.get["erased"]))
    return spark.createDataFrame(report, "table_name string, rows long, erased long")


def share_profiles(spark: SparkSession, tables_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """The landed table under pseudonyms that need the caller's key."""
    return P.share_profiles(read_table(spark, tables_dir, "profile_store"), key)


def export_person_data(spark: SparkSession, tables_dir: str, usernames=PEOPLE, output: str | None = None) -> DataFrame:
    """Every record held on the people named, in the responses, the topic and the landed table. Writes
    each with its source JSON to the folder ``output``; of a page with several people it holds only
    their own part. Returns the distinct records of each table."""
    output = output or os.path.join(new_run_dir(spark, "export_person_data"), "records")
    named = F.col("username").isin(list(usernames))
    results = typed_results(spark, tables_dir).where(named).distinct()
    times = read_table(spark, tables_dir, "api_responses").selectExpr("request_id", "requested_at AS at").distinct()
    messages = read_table(spark, tables_dir, "topic_messages", True).select(*MESSAGE_POSITION, "timestamp", "value")
    held = {
        "api_responses": results.join(times, "request_id").withColumnRenamed("element", "source"),
        "topic_messages": with_profile(messages).where(named).distinct().withColumns(
            {"at": F.col("timestamp"), "source": utf8_text("value")}),
        "profile_store": read_table(spark, tables_dir, "profile_store").where(named).withColumns(
            {"at": F.lit(None).cast("timestamp"), "source": F.to_json(F.struct(*PROFILE_FIELDS))}),
    }
    for name, records in held.items():
        records.select(*PROFILE_FIELDS, "at", "source").write.parquet(os.path.join(output, f"table_name={name}"))
    return P.distinct_records(spark.read.parquet(output))
