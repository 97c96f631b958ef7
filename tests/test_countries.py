"""Live counts per country. Users and messages are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidewater.operators.messages import with_profile
from tidewater.operators.profiles import enrich_with_country
from tidewater.plans.messages import latest_profile_per_username
from tidewater.schemas import MESSAGE_SCHEMA
from tidewater.streaming import countries as live_counts
from tidewater.streaming.countries import country_counts, country_of_messages, start_country_counts
from tidewater.streaming.landing import run_to_end

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
CODES = {"Norway": "NO", " norway": "NO", "Ireland": "IE", "Atlantis": None, None: None}


def test_users_move_with_their_newest_message(spark, scratch):
    rng = random.Random(3)
    countries = spark.createDataFrame([("Norway", "NO", "", ""), ("Ireland", "IE", "", "")],
                                      "country string, iso2 string, continent string, calling_code string")
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    newest = {}
    for run in range(3):
        for part in range(2):
            rows = []
            for i in range(12):
                user, nation = rng.choice(["a", "b", "c", "d", None]), rng.choice([*CODES])
                at, offset = T0 + dt.timedelta(minutes=rng.randrange(30)), run * 100 + part * 50 + i
                value = "{" + (f'"username":"{user}",' if user else "") + f'"nation":{"null" if nation is None else chr(34) + nation + chr(34)}' + "}"
                rows.append((None, value.encode(), "t", 0, offset, at, 0))
                if user:
                    newest[user] = max(newest.get(user, (T0 - dt.timedelta(1), 0, "")), (at, offset, CODES[nation] or ""))
            spark.createDataFrame(rows + rows[:3], MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{run}-{part}")
        run_to_end(start_country_counts(country_of_messages(with_profile(stream), countries), f"{scratch}/counts",
                                        f"{scratch}/checkpoint", {"availableNow": True}))
        expected = []
        for code in {c for *_, c in newest.values()}:
            times = [at for at, _, c in newest.values() if c == code]
            expected.append((code or None, len(times), max(times)))
        assert_same_rows(country_counts(spark, f"{scratch}/counts").collect(), expected)


def test_many_users_share_few_entries_of_the_state(spark, scratch, monkeypatch):
    monkeypatch.setattr(live_counts, "BLOCKS", 4, raising=False)
    placed = spark.range(300).selectExpr("concat('user', id) AS username", "id AS at", "'t' AS topic", "0 AS partition",
                                         "id AS offset", "if(id % 3 = 0, 'NO', 'IE') AS iso2")
    placed.write.parquet(f"{scratch}/in/0")
    stream = spark.readStream.schema(placed.schema).parquet(f"{scratch}/in/*")
    query = start_country_counts(stream, f"{scratch}/counts", f"{scratch}/checkpoint", {"availableNow": True})
    run_to_end(query)
    assert {r.iso2: r.users for r in country_counts(spark, f"{scratch}/counts").collect()} == {"NO": 100, "IE": 200}
    assert 0 < query.lastProgress.stateOperators[0].numRowsTotal <= 4
