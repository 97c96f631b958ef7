"""Tracing records from response to message, and collecting what is held on a person, against plain Python."""

import math
import os

from tests.compare import assert_same_rows, bag, norm
from tests.test_privacy import write_tables
from tidewater.plans.messages import parse_profile_json
from tidewater.plans.privacy import erase_people, export_person_data
from tidewater.plans.profiles import trace_published_records
from tidewater.plans.responses import responses_to_profile_table
from tidewater.schemas import MESSAGE_POSITION, PROFILE_FIELDS
from tidewater.sources import read_table


def record(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else 0.0 if v == 0.0 else v
                 for v in (row[f] for f in PROFILE_FIELDS))


def test_first_message_of_each_record(spark, sf001):
    times = {(r.topic, r.partition, r.offset): r.timestamp for r in
             read_table(spark, sf001, "topic_messages").select(*MESSAGE_POSITION, "timestamp").collect()}
    sent = {}
    for m in parse_profile_json(spark, sf001).collect():
        place = (m.topic, m.partition, m.offset)
        sent.setdefault(record(m), []).append((times[place], *place))
    asked = dict(read_table(spark, sf001, "api_responses").select("request_id", "requested_at").collect())
    expected = []
    for r in responses_to_profile_table(spark, sf001).collect():
        at = asked[r.request_id]
        first = min((m for m in sent.get(record(r), ()) if m[0] >= at), default=None)
        lag = first and round((first[0] - at).total_seconds() * 1_000_000)
        expected.append((r.request_id, at, *(first[1:] if first else [None] * 3), first and first[0], lag))
    got = trace_published_records(spark, sf001)
    assert got.columns == ["request_id", "requested_at", *MESSAGE_POSITION, "timestamp", "lag_us"]
    assert_same_rows(got.collect(), expected)
    assert any(e[-1] is not None for e in expected) and any(e[-1] is None for e in expected)


def test_export_holds_a_person_and_nobody_else(spark, sf001, scratch):
    out = os.path.join(scratch, "records")
    got = export_person_data(spark, sf001, output=out).collect()
    assert {r.username for r in got} == {"probe.monitor"} and len({r.table_name for r in got}) == 3
    for name, table in (("topic_messages", parse_profile_json(spark, sf001)), ("profile_store", read_table(spark, sf001, "profile_store"))):
        held = bag(table.where("username = 'probe.monitor'").select(*PROFILE_FIELDS).collect())
        assert {tuple(norm(r[f]) for f in PROFILE_FIELDS): r.records for r in got if r.table_name == name} == held
    sources = [r.source for r in spark.read.parquet(out).select("source").collect()]
    assert len(sources) == sum(r.records for r in got) and all(s.count('"username"') == 1 for s in sources)
    assert all((r.first_at is None) == (r.table_name == "profile_store") for r in got)


def test_nothing_is_left_to_export_after_erasure(spark, scratch):
    write_tables(spark, f"{scratch}/a")
    names = ["ann.b", "é"]
    assert {r.table_name: r.records for r in export_person_data(spark, f"{scratch}/a", names).groupBy("table_name").sum(
        "records").toDF("table_name", "records").collect()} == {"api_responses": 2, "profile_store": 3}
    erase_people(spark, f"{scratch}/a", names, f"{scratch}/b")
    assert export_person_data(spark, f"{scratch}/b", names).count() == 0
