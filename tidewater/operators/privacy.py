"""Requests about a person's data: erasing it, and sharing the rest under pseudonyms."""

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import utf8_text
from tidewater.functions.jsonwalk import json_values
from tidewater.functions.pseudonym import hmac_sha256
from tidewater.schemas import PROFILE_FIELDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

IDENTIFIERS = ["username", "email", "phone", "zip"]
SHARED = [*IDENTIFIERS, "gender", "age", "city", "nation"]


def names_person(text: str, names: set[str]) -> bool:
    """Whether a string value in the text's JSON is one of the names. Text that is not JSON names a
    person when it contains one."""
    values = json_values(text)
    if values is None:
        return any(name in text for name in names)
    return any(isinstance(v, str) and v in names for _, v in values)


def mentions(text: Column, usernames: list[str]) -> Column:
    """True where a JSON text names one of the people. Only text that contains a name, or a backslash
    that could hide one, is taken apart; the rest never leaves the JVM."""
    names = set(usernames)

    @F.pandas_udf("boolean")
    def named(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: t is not None and names_person(t, names)).astype(bool)

    suspect = text.rlike("|".join(["\\\\", *map(re.escape, sorted(names))]))
    return named(F.when(suspect, text))


def erase_from_responses(responses: DataFrame, usernames: list[str]) -> DataFrame:
    """Adds ``erased``, and empties the bodies that name a person."""
    marked = responses.withColumn("erased", mentions(F.col("body"), usernames))
    return marked.withColumn("body", F.when(~F.col("erased"), F.col("body")))


def erase_from_messages(messages: DataFrame, usernames: list[str]) -> DataFrame:
    """Adds ``erased``, and empties key and value of messages that name a person or have one as key."""
    is_key = F.coalesce(F.col("key").cast("string").isin(usernames), F.lit(False))
    marked = messages.withColumn("erased", mentions(utf8_text("value"), usernames) | is_key)
    return marked.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in ("key", "value")})


def share_profiles(profiles: DataFrame, key: str) -> DataFrame:
    """Profiles for other teams: identifiers become pseudonyms under ``key``, and columns that can
    name a person otherwise are left out. Equal texts have equal pseudonyms, so tables shared under one
    key can be joined. Whoever has the key can test guesses; this is not anonymisation."""
    return profiles.select(*(hmac_sha256(c, key).alias(c) if c in IDENTIFIERS else c for c in SHARED))


def distinct_records(found: DataFrame) -> DataFrame:
    """Equal records of a table as one row: how many there are, and the time ``at`` which they span."""
    return found.groupBy("table_name", *PROFILE_FIELDS).agg(
        F.count("*").alias("records"), F.min("at").alias("first_at"), F.max("at").alias("last_at"))
