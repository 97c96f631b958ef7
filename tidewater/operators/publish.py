"""Serialising profiles to message values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import MESSAGE_JSON_OPTIONS
from tidewater.schemas import PROFILE_FIELDS

# Keep JSON nulls instead of dropping the key.
KEEP_NULLS = dict(MESSAGE_JSON_OPTIONS, ignoreNullFields="false")

# Landed timestamps written as ISO-8601 UTC text with microseconds.
LANDED_JSON_OPTIONS = dict(KEEP_NULLS, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")


def profile_message_value(flat: DataFrame, zip_as_number: bool = True) -> Column:
    """The producer's message text for a flat profile: a JSON object with the 14 fields
    in order, nulls as JSON null. ``zip`` is a bare JSON integer by default, as existing
    consumers expect; a number of 39 digits is valid JSON but not a 64-bit integer."""
    text = F.to_json(F.struct(*[F.col(c) for c in PROFILE_FIELDS]), KEEP_NULLS)
    if zip_as_number:
        # Outside strings every quote is bare, and zip holds digits only.
        text = F.regexp_replace(text, r'"zip":"([0-9]+)"', '"zip":$1')
    return text


def landed_message_value() -> Column:
    """The message text of a landed profile, from which the consumer reads the same 14 fields. Times
    that ISO text cannot hold, before the year 1 or after 9999, are written in seconds."""
    seconds = F.floor(F.unix_micros("registered_date") / 1_000_000)
    iso = F.date_format(F.col("registered_date"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    date = F.when(F.year("registered_date").between(1, 9998), iso).otherwise(F.concat(F.lit("@"), seconds))
    fields = [date.alias(c) if c == "registered_date" else F.col(c) for c in PROFILE_FIELDS]
    # Inside strings every quote is escaped, so only the field itself looks like this.
    return F.regexp_replace(F.to_json(F.struct(*fields), KEEP_NULLS), r'"registered_date":"@(-?[0-9]+)"',
                            '"registered_date":$1')


def encode_profile_json(profiles: DataFrame) -> DataFrame:
    """Landed profile rows as JSON messages with all 14 keys, nulls kept."""
    return profiles.select(F.to_json(F.struct(*[F.col(c) for c in PROFILE_FIELDS]),
                                     LANDED_JSON_OPTIONS).alias("value"))
