"""Plan shapes: no Python in the hot path, one parse per message, no shuffle in the
landing, pruned scans, and a broadcast only for the fixed country lookup."""

from tidewater.operators import profiles as P
from tidewater.plans import messages, responses
from tidewater.schemas import MESSAGE_SCHEMA
from tidewater.streaming.landing import landed_rows


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_is_one_narrow_stage_with_one_parse(spark):
    msgs = spark.createDataFrame([], MESSAGE_SCHEMA)
    plan = plan_of(landed_rows(msgs))
    assert "Exchange" not in plan and plan.count("from_json(StructField(full_name") == 1
    assert "Python" not in plan


def test_batch_jobs_stay_on_the_jvm(spark, sf001):
    for job in [responses.responses_to_profile_table, responses.reject_responses, messages.parse_profile_json,
                messages.delivery_report, messages.latest_profile_per_username]:
        plan = plan_of(job(spark, sf001))
        assert "Python" not in plan and "Arrow" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(messages.delivery_report(spark, sf001))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0] if "ReadSchema: " in plan else ""
    formatted = messages.delivery_report(spark, sf001)._jdf.queryExecution().simpleString()
    assert "value" not in read_schema
    assert "value" not in formatted.split("FileScan parquet")[1].split("]")[0]


def test_body_parsed_once(spark, sf001):
    plan = plan_of(responses.requests_by_outcome(spark, sf001))
    assert plan.count("from_json(StructField(results") == 1


def test_country_lookup_is_broadcast(spark, sf001):
    store = spark.read.parquet(f"{sf001}/profile_store.parquet")
    countries = spark.read.parquet(f"{sf001}/country_codes.parquet")
    plan = plan_of(P.enrich_with_country(store, countries))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
