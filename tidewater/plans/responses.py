"""Producer jobs over the landed API responses (``api_responses``)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import md5_decimal
from tidewater.operators import history, inventory, responses as R, sketches
from tidewater.operators.messages import parse_profile_value, with_profile
from tidewater.operators.publish import profile_message_value
from tidewater.schemas import PROFILE_FIELDS
from tidewater.sinks.workspace import new_run_dir, stager
from tidewater.sources import read_table


def classified_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response row with its results array and reject reason.

    Landed copies of a response are identical, so the jobs below remove them from their
    own output (or from the few columns an aggregate needs) with ``distinct``; response
    bodies are parsed where they are stored and never shuffled.
    """
    return R.with_envelope(read_table(spark, tables_dir, "api_responses"))


def requests_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: its run, try, time, status and reject reason."""
    return classified_responses(spark, tables_dir).select(
        "request_id", "producer", "run_id", "try_number", "seq", "requested_at", "status", "reason").distinct()


def accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.accepted_responses(classified_responses(spark, tables_dir))


def reject_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected share and reasons per producer and UTC hour."""
    return R.reject_rate_by_hour(requests_by_outcome(spark, tables_dir))


def keep_ok_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses with status exactly 200, every column unchanged."""
    ok = R.keep_ok_responses(read_table(spark, tables_dir, "api_responses"))
    return R.distinct_responses(ok)


def reject_responses(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Writes the responses that yield no profile, with the first reason that applies, to
    ``<output>/rejected`` and the flat records of the others to ``<output>/accepted``. Returns
    the rejects."""
    output = output or new_run_dir(spark, "reject_responses")
    rejected = os.path.join(output, "rejected")
    R.reject_responses(classified_responses(spark, tables_dir)).distinct().write.parquet(rejected)
    flatten_profile(spark, tables_dir).write.parquet(os.path.join(output, "accepted"))
    return spark.read.parquet(rejected)


def unwrap_first_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First element of each accepted response's results, as JSON text."""
    return R.unwrap_first_result(accepted(spark, tables_dir)).distinct()


def explode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object element of every results array."""
    return R.explode_results(classified_responses(spark, tables_dir)).distinct()


def flatten_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer's flat 14-field record per accepted response."""
    return R.flatten_profile(accepted(spark, tables_dir)).distinct()


def flatten_all_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat record for every person of multi-record pages."""
    return R.flatten_all_results(R.explode_results(classified_responses(spark, tables_dir))).distinct()


def format_full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The display name (title, dot, first and last name) per accepted response."""
    return flatten_profile(spark, tables_dir).select("request_id", "full_name")


def format_street_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The street address (number, comma, street name) per accepted response."""
    return flatten_profile(spark, tables_dir).select("request_id", "address")


def parse_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude as doubles, NULL for bad text."""
    return flatten_profile(spark, tables_dir).select("request_id", "latitude", "longitude")


def md5_decimal_postcode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.md5_decimal_postcode(accepted(spark, tables_dir)).distinct()


def profile_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, value): the message the producer sends for each accepted response."""
    flat = flatten_profile(spark, tables_dir)
    return flat.select("request_id", profile_message_value(flat).alias("value"))


def responses_to_profile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both halves as one batch: each accepted response's message, parsed the way the
    consumer lands it with zip and picture kept as text."""
    messages = profile_messages(spark, tables_dir)
    parsed = parse_profile_value(F.col("value").cast("binary"), keep_values=True).alias("_p")
    return messages.select("request_id", parsed) \
        .select("request_id", *[F.col("_p")[c].alias(c) for c in PROFILE_FIELDS])


def typed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person of every page with the source JSON ``element`` and the 14 fields as they would land."""
    place = ["request_id", "element_index", "element"]
    found = R.explode_results(classified_responses(spark, tables_dir)).withColumn("_r", R.parse_result(F.col("element")))
    flat = found.select(*place, *R.flatten_result(F.col("_r")))
    return with_profile(flat.select(*place, profile_message_value(flat).cast("binary").alias("value"))).drop("value")


def fetch_outcomes_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and try: requests, accepted, rejected, connection errors, retried."""
    return history.fetch_outcomes_by_run(requests_by_outcome(spark, tables_dir))


def retry_resent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of tries that were retried, which a retry sends again."""
    return history.retry_resent_records(classified_responses(spark, tables_dir)).distinct()


def error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each producer's runs of consecutive failed requests."""
    classified = requests_by_outcome(spark, tables_dir).select("producer", "requested_at", "request_id", "reason")
    return history.error_streaks(stager(spark, "error_streaks")(classified))


def fetch_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: request count and approximate p50, p95, p99 latency."""
    timed = read_table(spark, tables_dir, "api_responses").select("request_id", "requested_at", "elapsed_ms")
    return sketches.fetch_latency_quantiles(timed.distinct())


def response_schema_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path and JSON type in the response bodies, and when it was seen."""
    return inventory.response_schema_inventory(read_table(spark, tables_dir, "api_responses"))


def reverse_zip_hashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed zip values matched to the postcodes seen in API responses, by hashing every
    distinct candidate postcode and joining on the hash."""
    elements = R.explode_results(classified_responses(spark, tables_dir))
    candidates = (elements.select(R.postcode_text(R.parse_result(F.col("element"))).alias("postcode_text"))
                  .distinct()
                  .withColumn("zip", md5_decimal("postcode_text")))
    zips = (read_table(spark, tables_dir, "profile_store").filter(F.col("zip").isNotNull())
            .groupBy("zip").agg(F.count(F.lit(1)).alias("rows")))
    return zips.join(candidates, "zip").select("zip", "postcode_text", "rows")


# Reference SQL (DuckDB, tables as views under their names) for jobs SQL can state exactly.

# One row per request with its reject reason (NULL when accepted).
_CLASSIFIED_SQL = """
WITH r AS (SELECT DISTINCT * FROM api_responses),
c AS (SELECT *, CASE
    WHEN status IS NULL THEN 'connection_error'
    WHEN status <> 200 THEN 'http_status'
    WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_body'
    WHEN coalesce(json_type(body, '$.results'), '') <> 'ARRAY'
      OR json_array_length(body, '$.results') = 0
      OR json_type(body, '$.results[0]') <> 'OBJECT' THEN 'no_results'
  END AS reason FROM r)
"""

KEEP_OK_RESPONSES_SQL = "SELECT DISTINCT * FROM api_responses WHERE status = 200"

REJECT_RESPONSES_SQL = _CLASSIFIED_SQL + """
SELECT request_id, status, error, reason FROM c WHERE reason IS NOT NULL
"""

FETCH_OUTCOMES_BY_RUN_SQL = _CLASSIFIED_SQL + """,
t AS (SELECT producer, run_id, try_number, count(*) AS requests,
             count(*) FILTER (WHERE reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
             count(*) FILTER (WHERE status IS NULL) AS connection_errors,
             min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at
      FROM c GROUP BY producer, run_id, try_number)
SELECT t.*, try_number < max(try_number) OVER (PARTITION BY producer, run_id) AS retried FROM t
"""

ERROR_STREAKS_SQL = _CLASSIFIED_SQL + """,
o AS (SELECT *, sum(CASE WHEN reason IS NULL THEN 1 ELSE 0 END) OVER (
          PARTITION BY producer ORDER BY requested_at, request_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak FROM c)
SELECT producer, arg_min(request_id, (requested_at, request_id)) AS first_request_id,
       arg_max(request_id, (requested_at, request_id)) AS last_request_id,
       min(requested_at) AS streak_start, max(requested_at) AS streak_end, count(*) AS failures
FROM o WHERE reason IS NOT NULL GROUP BY producer, streak
"""

REJECT_RATE_BY_HOUR_SQL = _CLASSIFIED_SQL + """
SELECT producer, date_trunc('hour', make_timestamp(epoch_us(requested_at))) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason = 'connection_error') AS connection_error,
       count(*) FILTER (WHERE reason = 'http_status') AS http_status,
       count(*) FILTER (WHERE reason = 'invalid_body') AS invalid_body,
       count(*) FILTER (WHERE reason = 'no_results') AS no_results,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS rejected_share
FROM c GROUP BY 1, 2
"""
