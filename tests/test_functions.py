"""Column helpers: hash vectors, formatting, number parsing, UTC calendar helpers."""

import datetime as dt
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import (
    format_full_name, format_street_address, md5_decimal, normalize_key, parse_decimal_double,
     utf8_text,
)

# Postcode texts and the decimal value of their MD5 digests, computed with hashlib.
HASH_VECTORS = [
    ("12345", "173447602773428053556316684567667297915"),
    ("01234", "86403811898707065432486842684363007864"),
    ("1234", "172615877915217560892406575915100721237"),
    ("EC1A 1BB", "329031638937793498313855036741789867527"),
]


def test_md5_decimal_vectors(spark):
    df = spark.createDataFrame([(t,) for t, _ in HASH_VECTORS] + [(None,)], "t string")
    got = dict(df.select("t", md5_decimal("t").alias("z")).collect())
    assert got == {**dict(HASH_VECTORS), None: None}


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_md5_decimal_equals_hashlib(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.z for r in df.select(md5_decimal("t").alias("z")).collect()]
    assert got == [str(int(hashlib.md5(t.encode()).hexdigest(), 16)) for t in texts]


def test_md5_decimal_extremes(spark):
    # Texts whose digests start with zero bits give shorter numbers without leading zeros.
    texts = [str(i) for i in range(2000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.z for r in df.select(md5_decimal("t").alias("z")).collect()]
    expected = [str(int(hashlib.md5(t.encode()).hexdigest(), 16)) for t in texts]
    assert got == expected and min(len(z) for z in got) < 38


def test_full_name_and_address_print_none_for_nulls(spark):
    df = spark.createDataFrame(
        [("Miss", "Zoë", "Example", "12", "Mill Lane"), ("Mr.", None, " Pad ", None, None)],
        "t string, f string, l string, n string, s string")
    got = df.select(format_full_name("t", "f", "l").alias("a"), format_street_address("n", "s").alias("b")).collect()
    assert [tuple(r) for r in got] == [("Miss. Zoë Example", "12, Mill Lane"), ("Mr.. None  Pad ", "None, None")]


def test_parse_decimal_double(spark):
    texts = ["-69.8246", " 134.5 ", "1e3", "", "n/a", None, "nan", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.x for r in df.select(parse_decimal_double("t").alias("x")).collect()]
    assert got == [-69.8246, 134.5, 1000.0, None, None, None, None, 0.5, 5.0]


def test_normalize_key(spark):
    df = spark.createDataFrame([(" Norway ",), ("UNITED STATES",), ("\tTürkiye\n",), (None,)], "t string")
    assert [r.k for r in df.select(normalize_key("t").alias("k")).collect()] == ["norway", "united states", "türkiye", None]


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xc3\xa9 \xff end"),), (bytearray(b""),), (None,)], "v binary")
    got = [r.t for r in df.select(utf8_text("v").alias("t")).collect()]
    assert got[0].startswith("ok é ") and "�" in got[0] and got[0].endswith(" end")
    assert got[1:] == ["", None]
