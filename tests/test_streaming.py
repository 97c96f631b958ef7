"""Streaming jobs over a folder of message files, run with availableNow."""

import datetime as dt
import os
import time

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.test_sinks import MadeUpApi
from tidewater.operators.messages import land_columns, with_profile
from tidewater.schemas import MESSAGE_SCHEMA
from tidewater.streaming.landing import LandingConflict, run_to_end, start_landing
from tidewater.streaming.pacing import fetch_run, paced_requests

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 23, 50, tzinfo=UTC)
NOW = {"availableNow": True}


def made_up_messages(start, n, late=False):
    rows = []
    for i in range(start, start + n):
        ts = T0 + dt.timedelta(minutes=i * 7) - (dt.timedelta(days=2) if late and i % 5 == 0 else dt.timedelta(0))
        value = f'{{"username":"u{i % 4}","city":"c{i}","zip":{10 ** 30 + i}}}'.encode() if i % 9 else None
        rows.append((None, value, "profiles.raw", i % 2, i, ts, 0))
    return rows


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_landing_equals_batch_and_resumes_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    first = made_up_messages(0, 30)
    write_batch(spark, src, "b0", first + first[:5])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(os.path.join(src, "*"))
    run_to_end(start_landing(stream, out, ckpt, trigger=NOW))
    batch = land_columns(spark.createDataFrame(first, MESSAGE_SCHEMA))
    assert_same_rows(spark.read.parquet(out).collect(), batch.collect())

    run_to_end(start_landing(stream, out, ckpt, trigger=NOW))
    assert spark.read.parquet(out).count() == 30

    second = made_up_messages(30, 20, late=True)
    write_batch(spark, src, "b1", second)
    run_to_end(start_landing(stream, out, ckpt, trigger=NOW))
    both = land_columns(spark.createDataFrame(first + second, MESSAGE_SCHEMA))
    assert_same_rows(spark.read.parquet(out).collect(), both.collect())


def test_copy_after_a_restart_lands_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    rows = made_up_messages(0, 8)
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(os.path.join(src, "*"))
    write_batch(spark, src, "b0", rows[:1])
    run_to_end(start_landing(stream, out, ckpt, trigger=NOW))
    time.sleep(2)
    write_batch(spark, src, "b1", [rows[0], rows[7]])
    run_to_end(start_landing(stream, out, ckpt, trigger=NOW))
    assert spark.read.parquet(out).count() == 2


def test_fetch_run_keeps_its_budget(spark, scratch):
    landed = fetch_run(spark, ["https://api.example/a", "https://api.example/b"], os.path.join(scratch, "out"),
                       os.path.join(scratch, "ckpt"), MadeUpApi, budget=3, pause_seconds=0.1)
    assert sorted((r.request_id, r.url[-1], r.status) for r in landed.collect()) == [
        (0, "a", 200), (1, "b", 200), (2, "a", 200)]


def test_new_checkpoint_on_landed_output_is_refused(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    write_batch(spark, src, "b0", made_up_messages(0, 5))
    stream = spark.readStream.schema(MESSAGE_SCHEMA).parquet(os.path.join(src, "*"))
    run_to_end(start_landing(stream, out, os.path.join(scratch, "ckpt-a"), trigger=NOW))
    with pytest.raises(LandingConflict):
        start_landing(stream, out, os.path.join(scratch, "ckpt-b"), trigger=NOW)


def test_paced_requests_keep_budget_and_pause(spark):
    stream = paced_requests(spark, "https://api.example/?results=1", budget=3, start_ms=0, pause_seconds=10)
    query = stream.writeStream.format("memory").queryName("paced_test") \
        .trigger(processingTime="100 milliseconds").start()
    deadline = time.time() + 20
    while time.time() < deadline and spark.sql("SELECT count(*) FROM paced_test").first()[0] < 3:
        time.sleep(0.2)
    time.sleep(1.0)
    query.stop()
    rows = sorted(spark.sql("SELECT seq, requested_at FROM paced_test").collect())
    assert [r.seq for r in rows] == [0, 1, 2]
    gaps = [(b.requested_at - a.requested_at).total_seconds() for a, b in zip(rows, rows[1:])]
    assert gaps == [10.0, 10.0]
