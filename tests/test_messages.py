"""Message operators on built messages: the malformed cases under both schemas,
quarantine reasons, unknown keys, delivery figures, late messages and sampling."""

import base64
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import messages as M
from tidewater.schemas import MESSAGE_SCHEMA, PROFILE_FIELDS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, tzinfo=UTC)

# Made-up payloads, including deliberately broken ones.
PAYLOADS = [
    None, b"", b"   ", b"{}", b"hello", b"null", b'{"city":"x","zip":', b'[{"city":"x"}]',
    b'{"City":"x","extra":1}', b'{"city":"1","city":"2"}', b'{"city":{"k":1}}',
    b'{"city":"x","registered_date":"nope"}', b'{"registered_date":1700000000}',
    b'{"city":"x","zip":"12","latitude":"1.5"}', b'{"zip":1,"picture":"aGk="}',
    b'{"zip":173447602773428053556316684567667297915,"age":42,"latitude":-69.8246}',
    b'\xff\xfe{"city":"x"}', b'{"registered_date":"2015-03-04T05:06:07.089Z"}',
    b'{"registered_date":"2015-03-04T05:06:07+01:00"}', b'{"registered_date":"2015-03-04T05:06:07"}',
]


def topic(spark, payloads=PAYLOADS, copies=True):
    rows = [(None, p, "t", i % 3, i, T0 + dt.timedelta(minutes=i), 0) for i, p in enumerate(payloads)]
    if copies:
        rows += rows[:3]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def by_offset(df):
    return {r.offset: r for r in df.collect()}


def test_parse_profile_json_one_row_per_message(spark):
    got = by_offset(M.parse_profile_json(M.distinct_messages(topic(spark))))
    assert len(got) == len(PAYLOADS)
    for off in [0, 1, 2, 3, 4, 5, 6, 7, 8]:
        assert all(got[off][c] is None for c in ["city", "zip", "age", "registered_date"])
    assert got[9].city == "2" and got[10].city == '{"k":1}' and got[11].city == "x"
    assert got[12].registered_date == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert got[13].city == "x" and got[13].zip == "12" and got[13].latitude is None
    assert got[15].zip == "173447602773428053556316684567667297915" and got[15].age == "42"
    assert math.isclose(got[15].latitude, -69.82460021972656, rel_tol=1e-12)
    assert got[16].city is None
    assert got[18].registered_date == dt.datetime(2015, 3, 4, 4, 6, 7)
    assert got[19].registered_date == dt.datetime(2015, 3, 4, 5, 6, 7)


def test_declared_types_lose_hashes_and_urls(spark):
    landed = by_offset(M.with_profile(M.distinct_messages(topic(spark)), keep_values=False))
    assert landed[15].zip is None and landed[14].zip == 1
    assert landed[14].picture == base64.b64decode("aGk=")


def test_quarantine_reasons(spark):
    got = {r.offset: r.reason for r in M.with_quarantine_reason(M.distinct_messages(topic(spark))).collect()}
    assert got[0] == "empty" and got[1] == "empty" and got[2] == "not_json" and got[4] == "not_json"
    assert got[5] == "not_object" and got[6] == "not_json" and got[7] == "not_object"
    assert got[8] is None and got[9] is None and got[3] is None
    assert got[11] == "bad_field" and got[13] == "bad_field" and got[12] is None
    assert got[16] == "not_utf8" and got[17] is None


def test_unknown_payload_keys(spark):
    got = {r.key_name: r.messages for r in M.unknown_payload_keys(topic(spark)).collect()}
    assert got == {"City": 1, "extra": 1}


def test_unknown_fields_keep_their_whole_values(spark):
    payloads = [
        '{"city":"x","City":"5","zip":1}', '{"b":5,"a":null,"b":{"k":[1,"x",null],"q":"\\""}}', '{"é\\"k":"a\\nb","z":[],"t":true}',
        '{"n":' + "7" * 45 + ',"f":1.50,"empty":"","":0}', '{"city":"x"}', '[{"a":1}]', '{"a":1} x', "", None, '{"s":"{\\"a\\":1}"}']
    got = by_offset(M.with_unknown_fields(topic(spark, [p if p is None else p.encode() for p in payloads], copies=False)))
    for i, text in enumerate(payloads):
        known = json.loads(text) if i in (0, 1, 2, 3, 4, 9) else {}
        unknown = {k: v for k, v in known.items() if k not in PROFILE_FIELDS}
        assert got[i].unknown_keys == sorted(unknown)
        assert (json.loads(got[i].unknown) if unknown else got[i].unknown) == (unknown or None)


def test_delivery_report_and_sizes(spark):
    distinct = M.distinct_messages(topic(spark))
    report = {r.partition: r for r in M.delivery_report(distinct).collect()}
    n0 = len(range(0, len(PAYLOADS), 3))
    assert report[0].messages == n0 and report[0].gaps == (report[0].max_offset - report[0].min_offset + 1 - n0)
    sizes = {r.partition: r for r in M.message_size_stats(distinct).collect()}
    assert sizes[0].null_values == 1 and sizes[1].min_bytes == 0


def test_late_messages_across_offset_buckets(spark, monkeypatch):
    monkeypatch.setattr(M, "OFFSET_BUCKET", 4)
    stamps = [0, 10, 5, 20, 2, 30, 29, 31, 1]
    rows = [(None, b"x", "t", 0, i, T0 + dt.timedelta(minutes=m), 0) for i, m in enumerate(stamps)]
    got = {r.offset: r.lag_us for r in M.late_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)).collect()}
    expected, best = {}, None
    for i, m in enumerate(stamps):
        if best is not None and (best - m) * 60_000_000 > 60_000_000:
            expected[i] = (best - m) * 60_000_000
        best = m if best is None else max(best, m)
    assert got == expected


def test_sample_is_reproducible_and_positional(spark):
    rows = [(None, bytes([i % 7]), "t", i % 4, i, T0, 0) for i in range(20000)]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    a = {r.offset for r in M.sample_messages(df, 0.01, 7).collect()}
    b = {r.offset for r in M.sample_messages(df.union(df), 0.01, 7).collect()}
    assert a == b
    for p in range(4):
        n = 5000
        k = len([o for o in a if o % 4 == p])
        assert abs(k - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    changed = spark.createDataFrame([(None, b"other", "t", i % 4, i, T0, 0) for i in range(20000)], MESSAGE_SCHEMA)
    assert {r.offset for r in M.sample_messages(changed, 0.01, 7).collect()} == a


def test_message_quality_by_day(spark):
    classified = M.with_quarantine_reason(M.distinct_messages(topic(spark)))
    days = M.message_quality_by_day(classified).collect()
    assert sum(r.messages for r in days) == len(PAYLOADS)
    assert sum(r.clean for r in days) + sum(r.empty + r.not_utf8 + r.not_json + r.not_object + r.bad_field
                                           for r in days) == len(PAYLOADS)


def test_fail_fast_parse_raises_on_malformed_values(spark):
    good = topic(spark, [b'{"city":"x"}'], copies=False)
    assert good.select(M.parse_profile_value(F.col("value"), fail_fast=True).alias("p")).first().p.city == "x"
    bad = topic(spark, [b'{"city":'], copies=False)
    with pytest.raises(Exception):
        bad.select(M.parse_profile_value(F.col("value"), fail_fast=True).alias("p")).collect()
