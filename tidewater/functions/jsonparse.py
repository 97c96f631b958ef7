"""JSON parsing options and checks shared by every parser in the library."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON (no single-quoted strings, no NaN); timestamps without a zone read as UTC.
MESSAGE_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "timeZone": "UTC"}

# Timestamps must be a full ISO-8601 date and time, with an optional fraction and zone.
ISO_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]"}

# The same, with a corrupt-record column to tell malformed text from a valid object.
STRICT_JSON_OPTIONS = dict(MESSAGE_JSON_OPTIONS, columnNameOfCorruptRecord="_corrupt_record")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_value(text) -> Column:
    """True when the whole text is one JSON value. The parser stops after the first value, so
    the text is read inside an array, where anything after it is an error. Only text with a
    closing bracket could end that array early; it is read inside an object as well."""
    c = _col(text)
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", MESSAGE_JSON_OPTIONS)) == 1
    member = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string, _corrupt_record string",
                         STRICT_JSON_OPTIONS)
    closed = F.when(c.contains("]"), member.isNotNull() & member["_corrupt_record"].isNull()).otherwise(True)
    return F.coalesce(alone & closed, F.lit(False))


def parse_json_object(text, schema, options: dict) -> Column:
    """The text's JSON object as a struct; NULL when the text is anything else."""
    c = _col(text)
    return F.when(is_json_value(c), F.from_json(c, schema, options))


def is_json_object(text) -> Column:
    """True when the text is a JSON object, false otherwise (including NULL text)."""
    probe = parse_json_object(text, "_probe string, _corrupt_record string", STRICT_JSON_OPTIONS)
    return F.coalesce(probe.isNotNull() & probe["_corrupt_record"].isNull(), F.lit(False))


def json_kind(text) -> Column:
    """``object``, ``array``, ``scalar`` or ``invalid`` for a JSON text; NULL for NULL."""
    c = _col(text)
    arr = F.from_json(c, "array<string>", MESSAGE_JSON_OPTIONS)
    return (F.when(c.isNull(), F.lit(None))
            .when(is_json_object(c), F.lit("object"))
            .when(~is_json_value(c), F.lit("invalid"))
            .when(arr.isNotNull(), F.lit("array"))
            .otherwise(F.lit("scalar")))
