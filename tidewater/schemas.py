"""Schemas of the records that flow through the library.

A profile is the producer's flat 14-field record. It is written to the topic as one
JSON object per message and landed by the consumer as a 14-column table.
"""

from pyspark.sql import types as T

# The producer's 14 profile fields, in message and table column order.
PROFILE_FIELDS = [
    "full_name", "gender", "age", "address", "city", "email", "phone", "nation",
    "username", "registered_date", "zip", "latitude", "longitude", "picture",
]


def _profile_schema(zip_type: T.DataType, picture_type: T.DataType) -> T.StructType:
    types = {
        "registered_date": T.TimestampType(),
        "zip": zip_type,
        "latitude": T.FloatType(),
        "longitude": T.FloatType(),
        "picture": picture_type,
    }
    return T.StructType([T.StructField(n, types.get(n, T.StringType()), True) for n in PROFILE_FIELDS])


# Landed profile with the hashed postcode and the picture URL kept as text.
PROFILE_SCHEMA = _profile_schema(T.StringType(), T.StringType())

# The consumer's declared types: a 39-digit hash does not fit a BIGINT and a URL is not
# base64, so under this schema zip and picture of normal records land as NULL.
PROFILE_SCHEMA_COMPAT = _profile_schema(T.LongType(), T.BinaryType())

# All 14 fields as raw JSON text: a JSON string as is, any other value as its JSON text.
# No value can fail this schema, so its corrupt-record column is set only for text that
# is not a JSON object.
PROFILE_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in PROFILE_FIELDS]
                                   + [T.StructField("_corrupt_record", T.StringType(), True)])

# Message rows in the column layout of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

MESSAGE_POSITION = ["topic", "partition", "offset"]

# One landed HTTP request of the producer.
RESPONSE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("producer", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("try_number", T.IntegerType(), True),
    T.StructField("seq", T.IntegerType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("url", T.StringType(), True),
    T.StructField("status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("elapsed_ms", T.IntegerType(), True),
])

# Response envelope: every element of ``results`` kept as its JSON text.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("results", T.ArrayType(T.StringType()), True),
    T.StructField("_corrupt_record", T.StringType(), True),
])


def _text(*names):
    return [T.StructField(n, T.StringType(), True) for n in names]


# The fields of one API result that the producer reads. Leaves are text so that
# numbers keep their JSON spelling (postcode, street number, age).
RESULT_SCHEMA = T.StructType(
    _text("gender")
    + [T.StructField("name", T.StructType(_text("title", "first", "last")), True)]
    + [T.StructField("location", T.StructType(
        [T.StructField("street", T.StructType(_text("number", "name")), True)]
        + _text("city", "country", "postcode")
        + [T.StructField("coordinates", T.StructType(_text("latitude", "longitude")), True)]), True)]
    + _text("email")
    + [T.StructField("login", T.StructType(_text("username")), True)]
    + [T.StructField("dob", T.StructType(_text("age")), True)]
    + [T.StructField("registered", T.StructType(_text("date")), True)]
    + _text("phone")
    + [T.StructField("picture", T.StructType(_text("large")), True)]
)

# The shared events table, a second record shape carried through the message path.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampNTZType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("event_type", T.StringType(), True),
    T.StructField("value", T.DoubleType(), True),
    T.StructField("props", T.StringType(), True),
])
