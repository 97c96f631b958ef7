"""Text helpers: display names, street addresses, UTF-8 decoding and match keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# How the producer prints a JSON null inside a formatted string.
NULL_TEXT = "None"

# Leading or trailing white space in the Unicode sense.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def printed(c) -> Column:
    """The text the producer prints for a value: the value itself, or ``None`` for null."""
    return F.coalesce(_col(c), F.lit(NULL_TEXT))


def format_full_name(title, first, last) -> Column:
    """``<title>. <first> <last>``: the dot is always added and parts are never trimmed."""
    return F.concat(printed(title), F.lit(". "), printed(first), F.lit(" "), printed(last))


def format_street_address(number, name) -> Column:
    """``<number>, <street name>``. A fraction of zeros is left out of the number."""
    whole = F.regexp_replace(_col(number), r"^(-?[0-9]+)\.0+\z", "$1")
    return F.concat(printed(whole), F.lit(", "), printed(name))


def utf8_text(binary) -> Column:
    """Message bytes to text. Invalid UTF-8 sequences become U+FFFD instead of failing."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def normalize_key(c) -> Column:
    """Match key of a free-text value: edge white space removed, lower-cased."""
    return F.lower(F.regexp_replace(_col(c), _EDGE_SPACE, ""))
