"""Operators over landed HTTP responses of the profile API.

A response is *accepted* when its status is exactly 200 and its body is a JSON object
whose ``results`` key holds a non-empty array that starts with an object. Everything
else becomes a reject row with a reason, instead of stopping the producer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    STRICT_JSON_OPTIONS, format_full_name, format_street_address, is_json_object, md5_decimal,
    parse_decimal_double, parse_json_object, printed, utc_hour,
)
from tidewater.schemas import ENVELOPE_SCHEMA, RESULT_SCHEMA

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["connection_error", "http_status", "invalid_body", "no_results"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per request. Landed copies of a response are identical in every column,
    so a whole-row ``distinct`` removes them; it hashes the rows (no sort)."""
    return responses.distinct()


def json_type(text: Column, path: str) -> Column:
    """The type of the value at ``path`` of a JSON text, such as ``STRING``; NULL if there is none."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), path, "variant"))


def mark_strings(results: Column, body: Column) -> Column:
    """``results`` with quotes around string elements that begin with a brace, which would
    otherwise look like objects. Only bodies with such a string are parsed for the types."""
    kinds = F.try_variant_get(F.try_parse_json(body), "$.results", "array<variant>")
    marked = F.zip_with(results, kinds, lambda text, kind: F.when(
        text.startswith("{") & ~F.schema_of_variant(kind).startswith("OBJECT"),
        F.concat(F.lit('"'), text, F.lit('"'))).otherwise(text))
    return F.when(body.rlike(r'"(\{|\\u007[bB])'), F.coalesce(marked, results)).otherwise(results)


def json_username(element: Column) -> Column:
    """``login.username`` of a result when it is a JSON string, else NULL."""
    name = F.from_json(element, "login struct<username string>", STRICT_JSON_OPTIONS)["login"]["username"]
    return F.when(~F.coalesce(json_type(element, "$.login.username") != "STRING", F.lit(False)), name)


def with_envelope(responses: DataFrame) -> DataFrame:
    """Adds ``results`` (each element as JSON text, NULL when the body has no array there)
    and ``reason`` (NULL for accepted responses, else the first failing check)."""
    # Only bodies of status-200 responses are parsed; other statuses are rejected first.
    env = F.when(F.col("status") == 200, parse_json_object(F.col("body"), ENVELOPE_SCHEMA, STRICT_JSON_OPTIONS))
    # The body is parsed once: a one-element generator keeps later filters on the
    # parsed value from being pushed below it (which would parse the body again).
    parsed = responses.select("*", F.explode(F.array(env)).alias("_env"))
    corrupt = F.col("_env._corrupt_record").isNotNull()
    # A corrupt record is either malformed text or a valid object whose results is not an
    # array; the second parse only runs for those rare rows.
    invalid = (F.col("body").isNull() | F.col("_env").isNull()
               | (corrupt & ~is_json_object(F.col("body"))))
    results = F.when(~corrupt, mark_strings(F.col("_env.results"), F.col("body")))
    first = F.get(results, 0)
    reason = (F.when(F.col("status").isNull(), F.lit("connection_error"))
              .when(F.col("status") != 200, F.lit("http_status"))
              .when(invalid, F.lit("invalid_body"))
              .when(F.coalesce(F.size(results), F.lit(0)) < 1, F.lit("no_results"))
              .when(~F.coalesce(first.startswith("{"), F.lit(False)), F.lit("no_results")))
    return parsed.withColumn("results", F.when(F.col("status") == 200, results)) \
        .withColumn("reason", reason).drop("_env")


def reject_rate_by_hour(classified: DataFrame) -> DataFrame:
    """Per producer and UTC hour of the request: requests, rejected, the rejected share
    and one count per reject reason, to alert on outages and rate limiting."""
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS]
    return (classified.groupBy("producer", utc_hour("requested_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("reason").isNotNull()).alias("rejected"),
                 *counts)
            .withColumn("rejected_share", F.col("rejected") / F.col("requests")))


def keep_ok_responses(responses: DataFrame) -> DataFrame:
    """Responses whose HTTP status is exactly 200, every column unchanged."""
    return responses.filter(F.col("status") == 200)


def reject_responses(classified: DataFrame) -> DataFrame:
    """Responses that yield no profile record, with the reason (see ``with_envelope``)."""
    return classified.filter(F.col("reason").isNotNull()) \
        .select("request_id", "status", "error", "reason")


def accepted_responses(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def unwrap_first_result(accepted: DataFrame) -> DataFrame:
    """The first element of each accepted response's results, as JSON text."""
    return accepted.select(
        "request_id",
        F.size("results").alias("result_count"),
        F.get(F.col("results"), 0).alias("first_result"),
    )


def explode_results(classified: DataFrame) -> DataFrame:
    """One row per object element of every results array of a 200 response."""
    return (classified
            .filter(F.col("results").isNotNull())
            .select("request_id", F.posexplode("results").alias("element_index", "element"))
            .filter(F.col("element").startswith("{"))
            .select("request_id", F.col("element_index").cast("int"),
                    json_username(F.col("element")).alias("username"),
                    "element"))


def postcode_text(result: Column) -> Column:
    """The postcode as the producer prints it before hashing: text as is, a number in its
    JSON spelling, ``None`` when null or missing."""
    return printed(result["location"]["postcode"])


def flatten_result(result: Column) -> list:
    """The producer's 14 profile columns built from one parsed result struct."""
    loc = result["location"]
    return [
        format_full_name(result["name"]["title"], result["name"]["first"],
                         result["name"]["last"]).alias("full_name"),
        result["gender"].alias("gender"),
        result["dob"]["age"].try_cast("int").alias("age"),
        format_street_address(loc["street"]["number"], loc["street"]["name"]).alias("address"),
        loc["city"].alias("city"),
        result["email"].alias("email"),
        result["phone"].alias("phone"),
        loc["country"].alias("nation"),
        result["login"]["username"].alias("username"),
        result["registered"]["date"].alias("registered_date"),
        md5_decimal(postcode_text(result)).alias("zip"),
        parse_decimal_double(loc["coordinates"]["latitude"]).alias("latitude"),
        parse_decimal_double(loc["coordinates"]["longitude"]).alias("longitude"),
        result["picture"]["large"].alias("picture"),
    ]


def parse_result(text: Column) -> Column:
    return F.from_json(text, RESULT_SCHEMA, STRICT_JSON_OPTIONS)


def flatten_profile(accepted: DataFrame) -> DataFrame:
    """The producer's flat record from the first result of each accepted response."""
    r = F.col("_r")
    return accepted.select("request_id", parse_result(F.get(F.col("results"), 0)).alias("_r")) \
        .select("request_id", *flatten_result(r))


def flatten_all_results(exploded: DataFrame) -> DataFrame:
    """The producer's flat record for every element of multi-record pages."""
    r = F.col("_r")
    return exploded.select("request_id", "element_index", parse_result(F.col("element")).alias("_r")) \
        .select("request_id", "element_index", *flatten_result(r))


def md5_decimal_postcode(accepted: DataFrame) -> DataFrame:
    """Each accepted response's postcode text and its decimal MD5 value."""
    r = parse_result(F.get(F.col("results"), 0))
    return accepted.select("request_id", postcode_text(r).alias("postcode_text")) \
        .withColumn("zip", md5_decimal("postcode_text"))
