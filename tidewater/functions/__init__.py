"""Column -> Column helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation and run on the JVM."""

from tidewater.functions.hashing import md5_decimal
from tidewater.functions.jsonparse import (
    ISO_TIMESTAMPS, MESSAGE_JSON_OPTIONS, STRICT_JSON_OPTIONS, is_json_object, is_json_value, json_kind, parse_json_object,
)
from tidewater.functions.numbers import digits_only, parse_decimal_double
from tidewater.functions.text import (
    format_full_name, format_street_address, normalize_key, printed, utf8_text,
)

__all__ = [
    "md5_decimal", "MESSAGE_JSON_OPTIONS", "STRICT_JSON_OPTIONS", "is_json_object", "is_json_value", "json_kind",
    "ISO_TIMESTAMPS", "parse_json_object",
    "digits_only", "parse_decimal_double", "format_full_name",
    "format_street_address", "normalize_key", "printed", "utf8_text",
]
