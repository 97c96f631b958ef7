"""The field inventory of response bodies, on made-up bodies."""

import datetime as dt

from tests.compare import assert_same_rows
from tidewater.operators.inventory import response_schema_inventory

T = [dt.datetime(2026, 3, 2, hour, tzinfo=dt.timezone.utc) for hour in range(9)]


def test_every_path_and_type_is_listed(spark):
    bodies = [
        '{"a":[1,2.5,"x",null,{"b":true}],"~/":{}}', '{"a":[],"a":{"*":0}}', r'{"a":"s"}', ' "text" ', "12" * 3000,
        '{"a":1} x', '{"a":NaN}', None]
    rows = [(i, at, body) for i, (at, body) in enumerate(zip(T, bodies))]
    rows += [rows[0]] * 2  # landed copies of one response
    got = response_schema_inventory(spark.createDataFrame(rows, "request_id long, requested_at timestamp, body string"))
    assert_same_rows(got.collect(), [
        ("", "object", 3, 3, T[0], T[2]), ("", "string", 1, 1, T[3], T[3]), ("", "number", 1, 1, T[4], T[4]),
        ("/a", "array", 1, 1, T[0], T[0]), ("/a", "object", 1, 1, T[1], T[1]), ("/a", "string", 1, 1, T[2], T[2]),
        ("/a/*", "number", 2, 3, T[0], T[1]), ("/a/*", "string", 1, 1, T[0], T[0]), ("/a/*", "null", 1, 1, T[0], T[0]),
        ("/a/*", "object", 1, 1, T[0], T[0]), ("/a/*/b", "boolean", 1, 1, T[0], T[0]), ("/~0~1", "object", 1, 1, T[0], T[0])])


def test_no_bodies(spark):
    rows = spark.createDataFrame([(1, T[0], None)], "request_id long, requested_at timestamp, body string")
    assert response_schema_inventory(rows).count() == 0
