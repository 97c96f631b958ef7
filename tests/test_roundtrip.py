"""Properties: landed rows survive encoding to messages and parsing back, and parsing
gives exactly one row per message whatever the bytes."""

import datetime as dt
import struct

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.operators.messages import parse_profile_json
from tidewater.operators.publish import encode_profile_json
from tidewater.schemas import MESSAGE_SCHEMA, PROFILE_FIELDS, PROFILE_SCHEMA

UTC = dt.timezone.utc


def as_float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


text = st.one_of(st.none(), st.text(max_size=12))
coordinate = st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False).map(as_float32))
instant = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1))
                    .map(lambda t: t.replace(tzinfo=UTC)))
# Made-up profile rows.
profile = st.tuples(text, text, text, text, text, text, text, text, text, instant, text, coordinate, coordinate, text)


@settings(max_examples=15, deadline=None)
@given(st.lists(profile, min_size=1, max_size=25))
def test_encode_then_parse_gives_the_row_back(spark, rows):
    landed = spark.createDataFrame(rows, PROFILE_SCHEMA)
    values = encode_profile_json(landed).select(F.encode("value", "UTF-8").alias("value"))
    messages = values.select(F.lit(None).cast("binary").alias("key"), "value", F.lit("t").alias("topic"),
                             F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    parsed = parse_profile_json(messages).select(*PROFILE_FIELDS)
    assert_same_rows(parsed.collect(), landed.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.binary(max_size=30)), min_size=1, max_size=30))
def test_parse_gives_one_row_per_message(spark, payloads):
    rows = [(None, p, "t", 0, i, dt.datetime(2026, 3, 2, tzinfo=UTC), 0) for i, p in enumerate(payloads)]
    parsed = parse_profile_json(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    assert sorted(r.offset for r in parsed.collect()) == list(range(len(payloads)))
