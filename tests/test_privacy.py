"""Erasing and sharing people's data. All people, messages and keys are made up for the tests."""

import datetime as dt
import hashlib
import hmac
import os

import pytest

from tests.compare import assert_same_rows
from tidewater.operators.privacy import share_profiles
from tidewater.plans.privacy import erase_people
from tidewater.schemas import MESSAGE_SCHEMA, PROFILE_FIELDS, PROFILE_SCHEMA, RESPONSE_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
# JSON or other text, and whether it names "ann.b" or "é".
TEXTS = [
    ('{"results":[{"login":{"username":"ann.b"}}]}', True), ('{"a":{"b":[1,["x","ann.b"]]}}', True),
    ('"ann.b"', True), (r'{"u":"ann.b"}', True), (r'{"u":"é"}', True), ('{"u":"é"}', True),
    ('{"ann.b":1}', False), ('{"u":"ann.bc"}', False), ('{"u":"annxb"}', False), ('{"u":"Ann.b"}', False),
    ('{"u":"ann.b","u":"other"}', False), ('{"u":"other","u":"ann.b"}', True), (r'{"u":"\"ann.b"}', False),
    ('{"u":"ann.b"', True), ("<p>ann.b</p>", True), ('{"u":NaN,"ann.b":1}', True), ("<p>ann</p>", False), ("", False), (None, False),
]


def write_tables(spark, folder):
    texts = [t for t, _ in TEXTS]
    responses = [(i, "p", "r", 1, 0, T0, "u", 200, t, None, 5) for i, t in enumerate([*texts, texts[0]])]
    messages = [(None, None if t is None else t.encode(), "t", 0, i, T0, 0) for i, t in enumerate(texts)]
    messages += [(b"ann.b", b"{}", "t", 0, 90, T0, 0), (b"ann", b"\xff ann.b", "t", 0, 91, T0, 0), (b"k", b"{}", "t", 0, 92, T0, 0)]
    people = ["ann.b", "ann.b", "Ann.b", None, "é", "x"]
    profiles = [tuple(u if f == "username" else None for f in PROFILE_FIELDS) for u in people]
    for name, rows, schema in (("api_responses", responses, RESPONSE_SCHEMA), ("topic_messages", messages, MESSAGE_SCHEMA),
                               ("profile_store", profiles, PROFILE_SCHEMA)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return responses, messages, profiles


def test_people_are_erased_everywhere_once(spark, scratch):
    responses, messages, profiles = write_tables(spark, f"{scratch}/a")
    named = sum(found for _, found in TEXTS)
    report = erase_people(spark, f"{scratch}/a", ["ann.b", "é"], f"{scratch}/b").collect()
    assert {r.table_name: (r.rows, r.erased) for r in report} == {
        "api_responses": (len(responses), named + 1), "topic_messages": (len(messages), named + 2), "profile_store": (6, 3)}
    left = {t for t, found in TEXTS if not found}
    assert_same_rows(spark.read.parquet(f"{scratch}/b/api_responses.parquet").collect(),
                     [(*r[:8], r[8] if r[8] in left else None, *r[9:]) for r in responses])
    kept = {t.encode() for t in left if t is not None}
    assert_same_rows(spark.read.parquet(f"{scratch}/b/topic_messages.parquet").collect(),
                     [m if m[1] in kept or m[4] == 92 else (None, None, *m[2:]) for m in messages])
    assert_same_rows(spark.read.parquet(f"{scratch}/b/profile_store.parquet").collect(),
                     [p for p in profiles if p[8] not in ("ann.b", "é")])
    again = erase_people(spark, f"{scratch}/b", ["ann.b", "é"], f"{scratch}/c").collect()
    assert [r.erased for r in again] == [0, 0, 0]


def test_an_empty_name_is_refused(spark, scratch):
    with pytest.raises(ValueError):
        erase_people(spark, scratch, ["ann.b", ""])


@pytest.mark.parametrize("key", ["", "change-me", "é" * 40, "k" * 64, "k" * 65])
def test_pseudonyms_are_those_of_hmac(spark, key):
    texts = ["probe.monitor", "", " é\n", None, "x" * 500]
    profiles = spark.createDataFrame([tuple(t for _ in PROFILE_FIELDS) for t in texts], ", ".join(f"{c} string" for c in PROFILE_FIELDS))
    shared = share_profiles(profiles, key)
    assert shared.columns == ["username", "email", "phone", "zip", "gender", "age", "city", "nation"]
    expected = [None if t is None else hmac.new(key.encode(), t.encode(), hashlib.sha256).hexdigest() for t in texts]
    assert_same_rows(shared.collect(), [(*[x] * 4, *[t] * 4) for x, t in zip(expected, texts)])
