"""Comparing and mending profile records across the responses, the topic and the landed table."""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidewater.functions import normalize_key
from tidewater.operators.components import connected_components
from tidewater.operators.profiles import country_lookup, field_rules, with_nation_key
from tidewater.operators.scans import with_running_max
from tidewater.schemas import MESSAGE_POSITION, PROFILE_FIELDS

# ``composed`` runs on executors, which then need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Columns that landings under the declared types lose.
LOST_FIELDS = ["zip", "picture"]
RECORD_FIELDS = [f for f in PROFILE_FIELDS if f not in LOST_FIELDS]


def reconcile_stages(responses: DataFrame, messages: DataFrame, landed: DataFrame) -> DataFrame:
    """Every distinct record (the fields that no stage loses) and how often each stage holds it."""
    stages = {"responses": responses, "messages": messages, "landed": landed}
    rows = None
    for name, df in stages.items():
        part = df.select(*RECORD_FIELDS, *[F.lit(int(name == other)).alias(other) for other in stages])
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy(*RECORD_FIELDS).agg(*[F.sum(name).alias(name) for name in stages])


def restore_lost_columns(store: DataFrame, parsed: DataFrame) -> DataFrame:
    """Store rows that lost zip and picture, with both taken from the newest message whose other
    fields are equal. All other rows stay as they are; ``restored`` tells which is which."""
    newest = F.max(F.struct("timestamp", *MESSAGE_POSITION, *LOST_FIELDS)).alias("_newest")
    matches = (parsed.where("username IS NOT NULL AND (zip IS NOT NULL OR picture IS NOT NULL)")
               .groupBy(*RECORD_FIELDS).agg(newest)
               .select(*[F.col(f).alias(f"_{f}") for f in RECORD_FIELDS], "_newest"))
    damaged = F.col("zip").isNull() & F.col("picture").isNull() & F.col("username").isNotNull()
    same = [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in RECORD_FIELDS]
    restored = store.where(damaged).join(matches, same, "left").withColumn("restored", F.col("_newest").isNotNull())
    columns = [F.col(f"_newest.{f}").alias(f) if f in LOST_FIELDS else F.col(f) for f in PROFILE_FIELDS]
    return restored.select(*columns, "restored").unionByName(
        store.where(~damaged).select(*PROFILE_FIELDS, F.lit(False).alias("restored")))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode normalisation form C."""
    return text.str.normalize("NFC")


def tidy(text: Column) -> Column:
    """Composed text with single spaces between words and none around them; NULL if empty."""
    spaced = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.when(spaced != "", spaced)


def clean_profiles(store: DataFrame, countries: DataFrame) -> DataFrame:
    """The landed rows as a tidy table: uniform text, values that meet their rules, the country's
    ISO code instead of its name, and no repeated or empty rows."""
    codes = country_lookup(countries).select("_nation_key", "iso2")
    rows = with_nation_key(store, "_nation_key").join(codes, "_nation_key", "left")
    texts = [c for c, kind in store.dtypes if kind == "string" and c != "nation"]
    rows = rows.withColumns({c: composed(F.lower(c) if c == "email" else F.col(c)) for c in texts})
    rows = rows.withColumns({c: tidy(F.col(c)) for c in texts})
    rows = rows.withColumns({c: F.when(rule, F.col(c)) for c, rule in field_rules().items()})
    columns = ["iso2" if c == "nation" else c for c in PROFILE_FIELDS]
    rows = rows.withColumn("age", F.col("age").cast("int")).select(*columns)
    return rows.dropna("all").distinct()


def resolve_person_identities(profiles: DataFrame) -> DataFrame:
    """Groups usernames that share an email address or a phone number, directly or through other
    usernames. Every contact links its usernames to the least of them, so a contact that very
    many share makes no more links than it has usernames."""
    named = profiles.where("username IS NOT NULL")
    contacts = named.select("username", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), normalize_key("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value")))).alias("c"))
    contacts = contacts.where("c.value != ''").distinct()
    least = contacts.groupBy("c").agg(F.min("username").alias("b"))
    persons = connected_components(contacts.join(least, "c").selectExpr("username AS a", "b"))
    users = (named.select("username").distinct().join(persons, F.col("username") == F.col("node"), "left")
             .select("username", F.coalesce("component", "username").alias("person_id")))
    return users.join(users.groupBy("person_id").agg(F.count(F.lit(1)).alias("usernames")), "person_id") \
        .select("username", "person_id", "usernames")


def record_digest() -> Column:
    """A digest of the 14 profile columns: equal for equal records (NULL equal to NULL, NaN to NaN, 0.0
    to -0.0), so that records are matched without moving them."""
    exact = {"registered_date": F.unix_micros("registered_date"),
             **{c: F.col(c) + F.lit(0).cast("float") for c in ("latitude", "longitude")}}
    return F.sha2(F.to_json(F.struct(*(exact.get(c, F.col(c)).alias(c) for c in PROFILE_FIELDS))), 256)


def first_messages(records: DataFrame, messages: DataFrame, stage) -> DataFrame:
    """For every record (``request_id``, ``requested_at``, ``digest``) the earliest message with its
    ``digest`` that is not older, and how much later it came. ``messages`` has positions and timestamps.

    Both are put on one time line per digest, which is scanned from its end: the last message passed is
    the earliest one that follows. A record that is published over and over, as monitoring accounts
    are, is scanned in slices of ten minutes."""
    told_apart = messages.groupBy("digest", "timestamp").agg(F.min(F.struct(*MESSAGE_POSITION)).alias("place"))
    sent = told_apart.select("digest", (-F.unix_micros("timestamp")).alias("back"), F.lit(0).alias("kind"), "place")
    asked = records.select("digest", (-F.unix_micros("requested_at")).alias("back"), F.lit(1).alias("kind"), "request_id")
    line = stage(sent.unionByName(asked, allowMissingColumns=True).withColumns({
        "slice": F.expr("floor(back / 600000000)"), "message": F.when(F.col("kind") == 0, F.struct("back", "place"))}))
    found = with_running_max(line, ["digest"], "slice", ["back", "kind"], "message", "next").where("kind = 1")
    return found.select(
        "request_id", F.timestamp_micros(-F.col("back")).alias("requested_at"),
        *(F.col("next.place")[c].alias(c) for c in MESSAGE_POSITION),
        F.timestamp_micros(-F.col("next.back")).alias("timestamp"),
        (F.col("back") - F.col("next.back")).alias("lag_us"))
