"""Single odd values neither fail a job nor slip through. All values are made up."""

import datetime as dt
import os

from tidewater.operators import messages as M, profiles as P
from tidewater.plans.messages import quarantine_bad_messages
from tidewater.schemas import MESSAGE_SCHEMA, PROFILE_FIELDS, PROFILE_SCHEMA

UTC = dt.timezone.utc


def parsed(spark, *values):
    rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
    df = M.with_quarantine_reason(M.with_profile(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    return df.orderBy("offset").collect()


def test_only_whole_standard_json_is_parsed(spark):
    bad = ['{"city":"x"} trailing', '{"age":01,"city":"x"}', '{"city":NaN}', '{"city":"a"}],[{"city":"b"}',
           '{"city":"x"},{"city":"y"}']
    assert [(r.city, r.age, r.reason) for r in parsed(spark, *bad)] == [(None, None, "not_json")] * len(bad)
    good, quoted = parsed(spark, '{"city":"[x]"}', '{"latitude":"NaN"}')
    assert (good.city, good.reason) == ("[x]", None)
    assert (quoted.latitude, quoted.reason) == (None, "bad_field")


def test_registered_date_is_a_full_timestamp(spark):
    texts = ['"2015-03-04"', '"2015"', '"10:30"', '"2015-03-04T05:06:07.5Z"', '"2015-03-04T05:06:07+02:00"', "1425445567"]
    dates = [r.registered_date for r in parsed(spark, *(f'{{"registered_date":{t}}}' for t in texts))]
    assert dates[:3] == [None] * 3
    assert [d.astimezone(UTC).isoformat() for d in dates[3:]] == [
        "2015-03-04T05:06:07.500000+00:00", "2015-03-04T03:06:07+00:00", "2015-03-04T05:06:07+00:00"]


def test_seconds_beyond_the_range_of_timestamps(spark):
    numbers = ["99999999999999999", "-99999999999999999", "9999999999999", "1425445567", "9" * 30]
    rows = parsed(spark, *(f'{{"city":"x","registered_date" : {n}}}' for n in numbers))
    assert [(r.city, r.registered_date is None, r.reason) for r in rows[:3]] == [("x", True, "bad_field")] * 3
    assert rows[3].registered_date.year == 2015 and rows[4].registered_date is None


def test_very_long_strings_are_told_apart(spark):
    texts = ['"' + "a" * 1_000_000 + '"', '"' + "\\n" * 500_000 + '"', '"' + "a" * 1_000_000, "[" + "1," * 500_000 + "1]"]
    assert [r.reason for r in parsed(spark, *texts)] == ["not_object", "not_object", "not_json", "not_object"]


def profile_rows(spark, **columns):
    n = len(next(iter(columns.values())))
    return spark.createDataFrame([tuple(columns.get(f, [None] * n)[i] for f in PROFILE_FIELDS) for i in range(n)],
                                 PROFILE_SCHEMA)


def test_ages_of_any_length_are_counted(spark):
    row = P.age_quantiles_by_nation(profile_rows(spark, nation=["n"] * 3, age=["12345678901", "9" * 50, "7"])).first()
    assert (row.ages, row.p25, row.p50, row.p75) == (3, 7, None, None)
    assert P.nation_summary(profile_rows(spark, nation=["n"], age=["9" * 50])).first().avg_age == 1e50


def test_far_coordinates_have_a_cell(spark):
    row = P.geo_grid_density(profile_rows(spark, latitude=[5e9], longitude=[1.5])).first()
    assert (row.lat_cell, row.lon_cell, row.rows) == (None, 1, 1)


def test_line_breaks_fail_the_field_rules(spark):
    rows = profile_rows(spark, age=["42\n"], email=["a@b.c\n"], zip=["1\n"])
    failed = {r.check_name: r.failed for r in P.profile_field_checks(rows).collect()}
    assert (failed["age"], failed["email"], failed["zip"]) == (1, 1, 1)


def test_quality_trend_counts_nulls_and_failures(spark):
    rows = profile_rows(spark, age=["42", "x", None]).selectExpr("date'2026-03-02' AS ingest_date", "*")
    trend = {r.column_name: r for r in P.profile_quality_trend(rows).collect()}
    assert len(trend) == 14
    assert (trend["age"].rows, trend["age"].nulls, trend["age"].failed) == (3, 1, 1)
    assert (trend["city"].null_fraction, trend["city"].failed) == (1.0, None)


def test_every_message_is_landed_or_quarantined(spark, sf001, scratch):
    reasons = quarantine_bad_messages(spark, sf001, os.path.join(scratch, "out"))
    landed, kept = (spark.read.parquet(os.path.join(scratch, "out", d)) for d in ("landed", "quarantine"))
    assert landed.columns == PROFILE_FIELDS and landed.count() == reasons.where("reason IS NULL").count()
    assert kept.where("reason IS NULL").count() == 0 and kept.count() + landed.count() == reasons.count()
