"""The API as a Spark data source, with a made-up API that answers and fails by a script."""

import os
from dataclasses import dataclass

from tests.compare import assert_same_rows
from tidewater.sources.api import ScheduledRequests, response_source, split_places
from tidewater.streaming.landing import run_to_end, start_append


@dataclass
class ScriptedApi:
    """Every producer has its own number of answers; each fetch leaves a trace in a folder."""

    sizes: dict
    traces: str

    def ends(self):
        return self.sizes

    def fetch(self, producer, place):
        with open(os.path.join(self.traces, f"{producer}-{place}"), "a") as f:
            f.write("x")
        return (None, None, None, "connection reset") if place % 5 == 4 else (place * 10, 200, f"{producer} {place}", None)


def answers(sizes):
    return [(p, i, *((None, None, None, "connection reset") if i % 5 == 4 else (i * 10, 200, f"{p} {i}", None)))
            for p, n in sizes.items() for i in range(n)]


def test_a_stopped_stream_goes_on_where_it_was(spark, scratch):
    traces, out = os.path.join(scratch, "traces"), os.path.join(scratch, "out")
    os.mkdir(traces)
    for sizes in ({"a": 3}, {"a": 3}, {"a": 23, "b": 7}, {"a": 24, "b": 7, "c": 1}):
        spark.dataSource.register(response_source(ScriptedApi(sizes, traces), per_task=5))
        rows = spark.readStream.format("profile_api").load()
        run_to_end(start_append(rows, out, os.path.join(scratch, "checkpoint"), {"availableNow": True}))
        assert_same_rows(spark.read.parquet(out).collect(), answers(sizes))
    assert all(os.path.getsize(os.path.join(traces, f)) == 1 for f in os.listdir(traces))  # none was asked twice
    assert_same_rows(spark.read.format("profile_api").load().collect(), answers(sizes))


def test_producers_are_fetched_side_by_side():
    places = split_places({"a": 3}, {"a": 14, "b": 2, "c": 0}, 5)
    assert [(p.producer, p.first, p.last) for p in places] == [("a", 3, 8), ("a", 8, 13), ("a", 13, 14), ("b", 0, 2)]


class MadeUpSite:
    def __init__(self, timeout):
        pass

    def __call__(self, url):
        if url == "down":
            raise ConnectionError("reset")
        return 200, url


def test_requests_become_due_on_schedule():
    requests = ScheduledRequests({"a": "https://api.example/", "b": "down"}, start=1000, make_fetch=MadeUpSite)
    due = {0: 0, 999: 0, 1000: 1, 1009: 1, 1010: 2, 1110: 12, 1299: 12, 1300: 13, 1425: 24, 1600: 25}
    assert {now: requests.ends(now)["b"] for now in due} == due
    assert requests.fetch("a", 7) == (7, 200, "https://api.example/", None)
    assert requests.fetch("b", 8) == (8, None, None, "ConnectionError: reset")
