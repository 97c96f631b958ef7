"""Writers and connectors: versioned tables, compaction, CSV, topic and store settings,
and the executor-side HTTP fetch with an injected transport."""

import datetime as dt
import os
import ssl

import pytest

from tests.compare import assert_same_rows
from tidewater.schemas import PROFILE_SCHEMA
from tidewater.sinks.objectstore import configure_object_store
from tidewater.sinks.tables import compact, export_csv, read_csv, read_current, replace_table
from tidewater.sinks.topic import as_topic_rows, write_topic_files
from tidewater.sources.http import Fetcher, fetch_responses

UTC = dt.timezone.utc

# Made-up profile rows with padding, quotes, commas, line breaks, empty text and nulls.
ROWS = [
    (" Mr. A  B ", "male", "42", "1, Road", "City, \"Quoted\"", " a@b.c ", "555", " Norway ", "u1",
     dt.datetime(2015, 3, 4, 5, 6, 7, 89000, tzinfo=UTC), "123", -69.8246, 134.5, "https://x.example/1.jpg"),
    ("line\nbreak", None, "", None, None, None, None, None, None, None, None, None, None, None),
    (None,) * 14,
    (None,) * 14,
]


def test_replace_table_switches_versions(spark, scratch):
    root = os.path.join(scratch, "table")
    df1 = spark.createDataFrame(ROWS, PROFILE_SCHEMA)
    v1 = replace_table(df1, root)
    assert read_current(spark, root).count() == 4
    v2 = replace_table(df1.limit(1), root)
    assert v1 != v2 and read_current(spark, root).count() == 1
    assert spark.read.parquet(v1).count() == 4


def test_compact_keeps_every_row(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame(ROWS * 50, PROFILE_SCHEMA).repartition(20).write.parquet(src)
    version = compact(spark, src, os.path.join(scratch, "compacted"), target_file_bytes=1 << 20)
    files = [f for f in os.listdir(version) if f.endswith(".parquet")]
    assert len(files) == 1
    assert_same_rows(spark.read.parquet(version).collect(), spark.read.parquet(src).collect())


def test_csv_round_trip_keeps_values(spark, scratch):
    out = os.path.join(scratch, "csv")
    export_csv(spark.createDataFrame(ROWS, PROFILE_SCHEMA), out)
    with open([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().startswith("full_name,gender,age")
    assert_same_rows(read_csv(spark, out, PROFILE_SCHEMA).collect(), spark.createDataFrame(ROWS, PROFILE_SCHEMA).collect())


def test_offsets_go_on_across_appends(spark, scratch):
    topic = os.path.join(scratch, "topic")
    values = spark.createDataFrame([("a",), ("b",), ("a",)], "value string")
    write_topic_files(values, topic, "t", 2)
    rows = write_topic_files(values, topic, "t", 2)
    assert rows.count() == rows.select("partition", "offset").distinct().count() == 6


def test_topic_rows_have_the_source_layout(spark):
    rows = as_topic_rows(spark.createDataFrame([("a",), ("b",)], "value string"), "profiles.raw", 6)
    assert [f.name for f in rows.schema.fields] == ["key", "value", "topic", "partition", "offset", "timestamp",
                                                   "timestampType"]
    assert all(0 <= r.partition < 6 and r.key is None for r in rows.collect())


class MadeUpApi:
    """Answers made-up bodies; every third request fails like a dropped connection."""

    def __init__(self, timeout):
        self.calls = 0

    def __call__(self, url):
        self.calls += 1
        if url.endswith("3"):
            raise ConnectionError("connection reset")
        return 200, '{"results":[{"login":{"username":"made-up"}}]}'


def test_fetch_responses_with_injected_api(spark):
    requests = spark.createDataFrame([(i, f"https://api.example/?results=1&n={i}") for i in range(10)],
                                     "request_id long, url string")
    got = {r.request_id: r for r in fetch_responses(requests, MadeUpApi, partitions=3).collect()}
    assert len(got) == 10
    assert got[3].status is None and "connection reset" in got[3].error
    assert got[4].status == 200 and got[4].error is None and got[4].elapsed_ms >= 0


def test_new_connections_share_the_trusted_certificates(monkeypatch):
    loads, load = [], ssl.SSLContext.load_default_certs
    monkeypatch.setattr(ssl.SSLContext, "load_default_certs", lambda self, *args: loads.append(1) or load(self, *args))
    fetch = Fetcher(timeout=1)
    for _ in range(3):
        with pytest.raises(ConnectionRefusedError):  # nothing listens on this port
            fetch("https://127.0.0.1:9/")
    assert len(loads) == 1


def test_configure_object_store_sets_bucket_scoped_settings(spark):
    # Made-up endpoint and keys.
    configure_object_store(spark, "http://store.example:9000", "made-up-key", "made-up-secret", bucket="checks")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.bucket.checks.endpoint") == "http://store.example:9000"
    assert conf.get("fs.s3a.bucket.checks.path.style.access") == "true"
