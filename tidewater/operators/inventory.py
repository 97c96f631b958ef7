"""What fields the source API's responses really have."""

import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.jsonwalk import json_values

# Functions of this module run on executors, which need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}


def count_fields(batches):
    """Arrow function: per batch, path and type, the bodies that hold it, how often, and when."""
    for batch in batches:
        bodies, values, first, last = Counter(), Counter(), {}, {}
        for at, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            found = Counter((path, JSON_TYPES[type(v)]) for path, v in json_values(body) or ())
            values.update(found)
            bodies.update(found.keys())
            for field in found:
                first[field], last[field] = min(at, first.get(field, at)), max(at, last.get(field, at))
        # A key can hold half of a surrogate pair, which no text can.
        paths = [path.encode("utf-8", "replace").decode() for path, _ in values]
        columns = [[kind for _, kind in values], [bodies[f] for f in values], list(values.values()),
                   [first[f] for f in values], [last[f] for f in values]]
        types = [pa.string(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([paths, *columns], types)],
                                         names=["path", "json_type", "responses", "occurrences", "first", "last"])


def response_schema_inventory(responses: DataFrame) -> DataFrame:
    """One row per path and JSON type found in bodies that are standard JSON, whatever the status:
    the responses that hold such a value, how many values there are, and when they were first and
    last requested. Every batch of bodies is counted where it is read, so only counts are merged."""
    distinct = responses.select("request_id", "requested_at", "body").where("body IS NOT NULL").distinct()
    counted = distinct.select(F.unix_micros("requested_at"), "body").mapInArrow(
        count_fields, "path string, json_type string, responses long, occurrences long, first long, last long")
    return counted.groupBy("path", "json_type").agg(
        F.sum("responses").alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))
