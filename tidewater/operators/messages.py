"""Operators over message rows in the Kafka source layout (key, value, topic, partition,
offset, timestamp, timestampType).

A landed topic table can hold the same message more than once; rows that share topic,
partition and offset are one message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import (
    ISO_TIMESTAMPS, MESSAGE_JSON_OPTIONS, STRICT_JSON_OPTIONS, is_json_object, is_json_value, json_kind, parse_decimal_double,
    parse_json_object,
    utc_date, utf8_text,
)
from tidewater.operators.scans import with_running_max
from tidewater.schemas import (
    MESSAGE_POSITION, PROFILE_FIELDS, PROFILE_SCHEMA, PROFILE_SCHEMA_COMPAT, PROFILE_TEXT_SCHEMA,
)


PROFILE_JSON_OPTIONS = MESSAGE_JSON_OPTIONS | ISO_TIMESTAMPS
# Seconds that no timestamp can hold (the last year is 294247). The JSON parser would turn them into
# some other date.
BEYOND_TIME = r'("registered_date"[ \t\r\n]*:[ \t\r\n]*)-?(9[2-9][0-9]{11}|[1-9][0-9]{13,})(?![0-9])'


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message position. Copies of a message are identical in every
    column, so a whole-row ``distinct`` over the selected columns removes them; it
    hashes the rows (no sort). Select the needed columns first to shuffle less."""
    return messages.distinct()


def decode_message_value(messages: DataFrame) -> DataFrame:
    """Value bytes as UTF-8 text (invalid bytes become U+FFFD), with the position."""
    return messages.select(*MESSAGE_POSITION, utf8_text("value").alias("value_text"))


def message_text(value) -> Column:
    """A message value as text, with null for a ``registered_date`` beyond the range of timestamps."""
    return F.regexp_replace(utf8_text(value), BEYOND_TIME, "$1null")


def parse_profile_value(value: Column, keep_values: bool = True, fail_fast: bool = False) -> Column:
    """The 14 typed profile fields of one message value as a struct.

    ``keep_values`` lands zip and picture as text; otherwise the consumer's declared
    BIGINT and BINARY types are used, under which hashes and URLs become NULL.
    Malformed values give NULL fields; with ``fail_fast`` they fail the job instead.
    """
    schema = PROFILE_SCHEMA if keep_values else PROFILE_SCHEMA_COMPAT
    text = message_text(value)
    if fail_fast:
        return F.from_json(text, schema, PROFILE_JSON_OPTIONS | {"mode": "FAILFAST"})
    return F.when(is_json_value(utf8_text(value)), F.from_json(text, schema, PROFILE_JSON_OPTIONS))


def with_profile(messages: DataFrame, keep_values: bool = True) -> DataFrame:
    """Message rows plus the 14 parsed profile columns (all NULL for unparseable values)."""
    return messages.withColumn("_p", parse_profile_value(F.col("value"), keep_values)) \
        .select(*[c for c in messages.columns], *[F.col("_p")[n].alias(n) for n in PROFILE_FIELDS])


def parse_profile_json(messages: DataFrame) -> DataFrame:
    """Position plus the 14 profile columns, zip and picture kept as text."""
    return with_profile(messages.select(*MESSAGE_POSITION, "value")).drop("value")


def land_columns(messages: DataFrame, keep_values: bool = True) -> DataFrame:
    """What the consumer lands for each message: only the 14 profile columns."""
    return messages.select(parse_profile_value(F.col("value"), keep_values).alias("data")) \
        .select("data.*")


def profiles_by_day(messages: DataFrame) -> DataFrame:
    """Each message's UTC date as ``ingest_date`` and its 14 profile columns, copies of a message once."""
    rows = with_profile(messages.select(*MESSAGE_POSITION, "timestamp", "value")).drop("value").distinct()
    return rows.select(utc_date("timestamp").alias("ingest_date"), *PROFILE_FIELDS)


def parse_registered_date(messages: DataFrame) -> DataFrame:
    """``registered_date`` of each message as a timestamp: ISO-8601 text (UTC when no
    zone is given) or epoch seconds; anything else is NULL."""
    parsed = parse_json_object(message_text("value"), "registered_date timestamp", PROFILE_JSON_OPTIONS)
    return messages.select(*MESSAGE_POSITION, parsed["registered_date"].alias("registered_date"))


# Quarantine reasons, in the order they are tested.
QUARANTINE_REASONS = ["empty", "not_utf8", "not_json", "not_object", "bad_field"]


def with_quarantine_reason(messages: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a message that lands cleanly, else why it does not.

    A field is bad when its key holds a non-null value that its column cannot take:
    latitude or longitude that is not a JSON number, or registered_date that is neither
    an integer nor ISO-8601 text. Unknown or wrongly cased keys are not faults.
    """
    text = utf8_text("value")
    typed = F.from_json(message_text("value"), PROFILE_SCHEMA, PROFILE_JSON_OPTIONS)
    raw = parse_json_object(text, PROFILE_TEXT_SCHEMA, STRICT_JSON_OPTIONS)
    df = messages.withColumn("_typed", typed).withColumn("_raw", raw)
    bad_field = F.lit(False)
    for name in ["latitude", "longitude", "registered_date"]:
        bad_field = bad_field | (F.col("_raw")[name].isNotNull() & F.col("_typed")[name].isNull())
    raw_ok = F.col("_raw").isNotNull() & F.col("_raw._corrupt_record").isNull()
    reason = (F.when(F.col("value").isNull() | (F.octet_length("value") == 0), F.lit("empty"))
              .when(~F.is_valid_utf8(F.col("value").cast("string")), F.lit("not_utf8"))
              .when(~raw_ok & ~is_json_object(text),
                    F.when(json_kind(text) == "invalid", F.lit("not_json")).otherwise(F.lit("not_object")))
              .when(bad_field, F.lit("bad_field")))
    return df.withColumn("reason", reason).drop("_typed", "_raw")


def repaired_profiles(messages: DataFrame) -> DataFrame:
    """The position and 14 fields of every message with a field that its column cannot take, repaired.
    A latitude or longitude given as text becomes a number. Fields that stay unreadable, and numbers
    that are not finite, are NULL."""
    bad = with_quarantine_reason(messages).where("reason = 'bad_field'")
    raw = parse_json_object(utf8_text("value"), PROFILE_TEXT_SCHEMA, STRICT_JSON_OPTIONS)
    rows = with_profile(bad.select(*MESSAGE_POSITION, "value", raw.alias("_raw")))
    for name in ("latitude", "longitude"):
        number = F.coalesce(F.col(name), parse_decimal_double(F.col("_raw")[name]).cast("float"))
        rows = rows.withColumn(name, F.when(F.abs(number) < float("inf"), number))
    return rows.select(*MESSAGE_POSITION, *PROFILE_FIELDS)


def with_unknown_fields(messages: DataFrame) -> DataFrame:
    """Adds ``unknown_keys``, the top-level keys of an object payload that are no profile column, in
    code-point order, and ``unknown``, a JSON object of these keys and their whole values (NULL when
    there are none). Of repeated keys the last counts. Only payloads with such keys are parsed for
    their values."""
    text = utf8_text("value")
    unknown = F.array_sort(F.array_except(F.json_object_keys(text), F.array(*map(F.lit, PROFILE_FIELDS))))
    keys = F.when((F.size(unknown) > 0) & is_json_object(text), unknown)
    # As text, numbers keep all their digits; as variants, strings are told from other values.
    fields = F.when(F.col("unknown_keys").isNotNull(), F.map_entries(F.from_json(text, "map<string,string>", MESSAGE_JSON_OPTIONS)))
    kinds = F.map_entries(F.from_json(text, "map<string,variant>", MESSAGE_JSON_OPTIONS))

    def quoted(value: Column) -> Column:
        listed = F.to_json(F.array(value))
        return F.substring(listed, F.lit(2), F.length(listed) - 2)

    def member(field: Column, kind: Column) -> Column:
        is_text = F.schema_of_variant(kind["value"]) == "STRING"
        value = F.when(is_text, quoted(field["value"])).otherwise(field["value"])
        return F.struct(field["key"].alias("key"), F.concat(quoted(field["key"]), F.lit(":"), F.coalesce(value, F.lit("null"))).alias("text"))

    def last(key: Column) -> Column:
        return F.element_at(F.filter("_fields", lambda f: f["key"] == key), -1)["text"]

    rows = messages.withColumn("unknown_keys", keys).withColumn("_fields", F.zip_with(fields, kinds, member))
    members = F.array_join(F.transform("unknown_keys", last), ",")
    return (rows.withColumn("unknown", F.when(F.col("unknown_keys").isNotNull(), F.concat(F.lit("{"), members, F.lit("}"))))
            .withColumn("unknown_keys", F.coalesce("unknown_keys", F.array().cast("array<string>"))).drop("_fields"))


def unknown_payload_keys(messages: DataFrame) -> DataFrame:
    """Top-level keys of object payloads that are not profile columns (case-sensitive)."""
    text = utf8_text("value")
    keys = F.array_distinct(F.json_object_keys(text))
    known = F.array(*[F.lit(n) for n in PROFILE_FIELDS])
    return (messages
            .filter(is_json_object(text))
            .select(*MESSAGE_POSITION, "timestamp",
                    F.explode(F.array_except(keys, known)).alias("key_name"))
            .distinct()
            .groupBy("key_name")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_offset_time")))


def message_size_stats(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, null values and payload byte statistics.

    Each value is measured where it is stored; copies of a message are then removed from
    (position, size) rows, so payloads are never shuffled."""
    sized = messages.select(*MESSAGE_POSITION, F.octet_length("value").alias("_bytes")).distinct()
    size = F.col("_bytes")
    return sized.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(size.isNull()).alias("null_values"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
    )


def duplicate_payloads(distinct: DataFrame) -> DataFrame:
    """Byte-identical values held by two or more messages, grouped by their SHA-256."""
    return (distinct.filter(F.col("value").isNotNull())
            .groupBy(F.sha2("value", 256).alias("_digest"))
            .agg(F.first("value").alias("value"), F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("topic", "partition").alias("partitions"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .filter(F.col("copies") >= 2).drop("_digest"))


def delivery_report(distinct: DataFrame) -> DataFrame:
    """Per topic partition: messages delivered, offsets spanned, gaps and time range."""
    return (distinct.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("timestamp").alias("first_timestamp"),
                 F.max("timestamp").alias("last_timestamp"))
            .select("topic", "partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
                    "first_timestamp", "last_timestamp"))


# Offsets per scan bucket of ``late_messages``; a hot partition is split into buckets.
OFFSET_BUCKET = 1 << 16


def late_messages(distinct: DataFrame, threshold_us: int = 60_000_000) -> DataFrame:
    """Messages whose timestamp is more than ``threshold_us`` older than the newest
    timestamp logged before them (smaller offset) in the same topic partition."""
    ts_us = F.unix_micros("timestamp")
    scanned = with_running_max(
        distinct.select(*MESSAGE_POSITION, "timestamp", ts_us.alias("_ts_us"),
                        F.floor(F.col("offset") / OFFSET_BUCKET).alias("_bucket")),
        keys=["topic", "partition"], bucket="_bucket", order=["offset"],
        value="_ts_us", out="_prev_max")
    lag = F.col("_prev_max") - F.col("_ts_us")
    return scanned.filter(lag > threshold_us).select(*MESSAGE_POSITION, "timestamp", lag.alias("lag_us"))


def sample_messages(messages: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample of messages, chosen by a hash of the position and
    the seed only (never the content). Sampling happens before de-duplication, so only
    the sample is shuffled."""
    h = F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(int(seed)))
    u = F.shiftrightunsigned(h, 11) / float(1 << 53)
    return messages.filter(u < F.lit(float(fraction))).distinct()


def message_quality_by_day(classified: DataFrame) -> DataFrame:
    """Per UTC day of the message timestamp: messages, those that land cleanly, and one
    count per quarantine reason (``classified`` carries ``with_quarantine_reason``)."""
    counts = [F.count_if(F.col("reason") == r).alias(r) for r in QUARANTINE_REASONS]
    return (classified.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("clean"), *counts))
