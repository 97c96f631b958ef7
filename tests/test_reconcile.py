"""Reconciling, restoring, cleaning and grouping profile records, on made-up rows."""

import collections
import datetime as dt

from tidewater.operators import reconcile
from tidewater.schemas import PROFILE_FIELDS, PROFILE_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def rows(spark, *records):
    return spark.createDataFrame([tuple(r.get(f) for f in PROFILE_FIELDS) for r in records], PROFILE_SCHEMA)


def test_reconcile_counts_each_record_per_stage(spark):
    a, b = {"username": "a", "latitude": 0.0}, {"username": "b"}
    got = reconcile.reconcile_stages(rows(spark, a, a | {"latitude": -0.0}), rows(spark, a | {"zip": "1"}, {}), rows(spark, b))
    assert {(r.username, r.responses, r.messages, r.landed) for r in got.collect()} == {
        ("a", 2, 1, 0), (None, 0, 1, 0), ("b", 0, 0, 1)}


def test_lost_columns_come_from_the_newest_match(spark):
    a = {"username": "a", "city": "x"}
    store = rows(spark, a, a, a | {"city": None}, {"city": "x"}, a | {"zip": "0"})
    parsed = rows(spark, a | {"zip": "1"}, a | {"zip": "2", "picture": "p"}, a, {"city": "x", "zip": "3"})
    parsed = parsed.selectExpr("*", "'t' AS topic", "0 AS partition", "coalesce(bigint(zip), 9L) AS offset").withColumn(
        "timestamp", reconcile.F.lit(T0))
    got = collections.Counter((r.username, r.city, r.zip, r.picture, r.restored)
                              for r in reconcile.restore_lost_columns(store, parsed).collect())
    assert got == {("a", "x", "2", "p", True): 2, ("a", None, None, None, False): 1,
                   (None, "x", None, None, False): 1, ("a", "x", "0", None, False): 1}


def test_cleaning_tidies_text_and_drops_invalid_values(spark):
    countries = spark.createDataFrame([("Norway", "NO", "NOR", "Europe", "+47")],
                                      "country string, iso2 string, iso3 string, continent string, calling_code string")
    store = rows(spark, {"full_name": " Zoe\u0308 \u00a0 B ", "age": "42", "email": " A@b.c ", "nation": " norway "},
                 {"full_name": "Zo\u00eb B", "age": "042", "email": "a@b.c", "nation": "NORWAY"},
                 {"full_name": " ", "age": "x", "latitude": 91.0}, {})
    got = reconcile.clean_profiles(store, countries).collect()
    assert [(r.full_name, r.age, r.email, r.iso2) for r in got] == [("Zo\u00eb B", 42, "a@b.c", "NO")]


def test_people_are_linked_through_shared_contacts(spark):
    people = rows(spark, {"username": "c", "email": "X@y.z"}, {"username": "b", "email": " x@y.z", "phone": "1-2"},
                  {"username": "a", "phone": "(12)"}, {"username": "d", "email": " ", "phone": "none"},
                  {"username": "e", "phone": "-"}, {"email": "x@y.z"})
    assert {tuple(r) for r in reconcile.resolve_person_identities(people).collect()} == {
        ("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)}
