"""API response operators on built responses, one per acceptance case."""

import hashlib
import json
import os

from tidewater.operators import responses as R
from tidewater.plans.responses import reject_responses
from tidewater.operators.publish import profile_message_value
from tidewater.schemas import RESPONSE_SCHEMA

# A made-up person in the shape the profile API returns.
WORKED = {
    "gender": "female",
    "name": {"title": "Miss", "first": "Zoë", "last": "Example"},
    "location": {"street": {"number": 12, "name": "Mill Lane"}, "city": "Testville", "country": "Norway",
                 "postcode": 12345, "coordinates": {"latitude": "-69.8246", "longitude": "134.5"}},
    "email": "zoe@example.com", "login": {"username": "zoe12"}, "dob": {"age": 42},
    "registered": {"date": "2015-03-04T05:06:07.089Z"}, "phone": "555-0100",
    "picture": {"large": "https://example.com/p/1.jpg"}, "unused": True,
}


def body(results, key="results"):
    return json.dumps({key: results, "info": {"seed": "x"}})


def responses(spark):
    rows = [
        (1, 200, body([WORKED]), None),
        (2, 200, body([WORKED, dict(WORKED, login={"username": "second"})]), None),
        (3, 500, body([WORKED]), None),
        (4, None, None, "ConnectionError: refused"),
        (5, 200, '{"results":[{"gender":', None),
        (6, 200, "<!DOCTYPE html><html></html>", None),
        (7, 200, body([]), None),
        (8, 200, body([WORKED], key="Results"), None),
        (9, 200, body(["text", WORKED]), None),
        (10, 204, "", None),
        (11, 200, "[1, 2]", None),
        (12, 200, '{"results": "none"}', None),
        (1, 200, body([WORKED]), None),
    ]
    full = [(rid, "p-0", "scheduled__x", 1, 0, None, "u", st, b, e, 10) for rid, st, b, e in rows]
    return spark.createDataFrame(full, RESPONSE_SCHEMA)


def test_reject_reasons(spark):
    classified = R.with_envelope(R.distinct_responses(responses(spark)))
    got = {r.request_id: r.reason for r in R.reject_responses(classified).collect()}
    assert got == {3: "http_status", 4: "connection_error", 5: "invalid_body", 6: "invalid_body",
                   7: "no_results", 8: "no_results", 9: "no_results", 10: "http_status",
                   11: "invalid_body", 12: "no_results"}
    accepted = [r.request_id for r in R.accepted_responses(classified).collect()]
    assert sorted(accepted) == [1, 2]


def test_flatten_worked_record(spark):
    classified = R.with_envelope(R.distinct_responses(responses(spark)))
    row = R.flatten_profile(R.accepted_responses(classified)).filter("request_id = 1").first()
    assert row.full_name == "Miss. Zoë Example" and row.address == "12, Mill Lane" and row.age == 42
    assert row.zip == "173447602773428053556316684567667297915"
    assert (row.latitude, row.longitude) == (-69.8246, 134.5)
    assert row.registered_date == "2015-03-04T05:06:07.089Z" and row.picture == "https://example.com/p/1.jpg"


def test_unwrap_and_explode(spark):
    classified = R.with_envelope(R.distinct_responses(responses(spark)))
    first = {r.request_id: (r.result_count, json.loads(r.first_result)["login"]["username"])
             for r in R.unwrap_first_result(R.accepted_responses(classified)).collect()}
    assert first == {1: (1, "zoe12"), 2: (2, "zoe12")}
    exploded = sorted((r.request_id, r.element_index, r.username) for r in R.explode_results(classified).collect())
    assert exploded == [(1, 0, "zoe12"), (2, 0, "zoe12"), (2, 1, "second"), (9, 1, "zoe12")]


def test_message_value_is_the_producer_record(spark):
    classified = R.with_envelope(R.distinct_responses(responses(spark)))
    flat = R.flatten_profile(R.accepted_responses(classified)).filter("request_id = 1")
    value = json.loads(flat.select(profile_message_value(flat).alias("v")).first().v)
    assert list(value) == ["full_name", "gender", "age", "address", "city", "email", "phone", "nation",
                           "username", "registered_date", "zip", "latitude", "longitude", "picture"]
    assert value["zip"] == 173447602773428053556316684567667297915 and value["age"] == 42


def test_null_name_parts_and_string_postcode(spark):
    person = dict(WORKED, name={"title": "Mr", "first": None}, location=dict(WORKED["location"], postcode="01234",
                  street={"number": "7", "name": None}))
    df = spark.createDataFrame([(1, "p", "r", 1, 0, None, "u", 200, body([person]), None, 1)], RESPONSE_SCHEMA)
    row = R.flatten_profile(R.accepted_responses(R.with_envelope(df))).first()
    assert row.full_name == "Mr. None None" and row.address == "7, None"
    assert row.zip == "86403811898707065432486842684363007864"
    pc = R.md5_decimal_postcode(R.accepted_responses(R.with_envelope(df))).first()
    assert pc.postcode_text == "01234"
    missing = spark.createDataFrame([(2, "p", "r", 1, 0, None, "u", 200, body([{"login": {}}]), None, 1)], RESPONSE_SCHEMA)
    pc = R.md5_decimal_postcode(R.accepted_responses(R.with_envelope(missing))).first()
    assert pc.postcode_text == "None" and pc.zip == str(int(hashlib.md5(b"None").hexdigest(), 16))


def test_reject_rate_by_hour(spark):
    classified = R.with_envelope(R.distinct_responses(responses(spark)))
    row = R.reject_rate_by_hour(classified).first()
    assert (row.requests, row.rejected, row.http_status, row.connection_error, row.invalid_body,
            row.no_results) == (12, 10, 2, 1, 3, 4)
    assert row.rejected_share == 10 / 12


def test_acceptance_and_usernames_follow_the_json_types(spark):
    # Made-up bodies: text after the JSON, a bare NaN, and strings that look like objects.
    bodies = {1: '{"results":[{"login":{"username":"u"}}]} x', 2: '{"results":[NaN]}', 3: '{"results":["{a"]}',
              4: '{"results":[{"login":{"username":123}}, "{b"]}', 5: '{"results":[{"a":"{b"}]}'}
    df = spark.createDataFrame([(i, "p", "r", 1, 0, None, "u", 200, b, None, 1) for i, b in bodies.items()],
                               RESPONSE_SCHEMA)
    classified = R.with_envelope(df)
    assert {r.request_id: r.reason for r in classified.collect()} == {
        1: "invalid_body", 2: "invalid_body", 3: "no_results", 4: None, 5: None}
    assert sorted((r.request_id, r.element_index, r.username) for r in R.explode_results(classified).collect()) == [
        (4, 0, None), (5, 0, None)]


def test_rejects_and_accepted_records_are_written_apart(spark, sf001, scratch):
    rejected = reject_responses(spark, sf001, os.path.join(scratch, "out"))
    accepted = spark.read.parquet(os.path.join(scratch, "out", "accepted"))
    requests = spark.read.parquet(os.path.join(sf001, "api_responses.parquet")).select("request_id").distinct()
    both = accepted.select("request_id").union(rejected.select("request_id"))
    assert both.count() == both.distinct().count() == requests.count()
