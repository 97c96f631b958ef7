"""Number parsing that never fails a job on bad text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent, padded by white space.
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# ASCII digits only.
ASCII_DIGITS = r"^[0-9]+\z"


def parse_decimal_double(text) -> Column:
    """Decimal text to the nearest double; NULL for empty, missing or unparseable text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(DECIMAL_NUMBER), c.cast("double"))


def digits_only(text) -> Column:
    """The value of text made of ASCII digits only, else NULL. It is a double, so that no
    number of digits overflows."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ASCII_DIGITS), c.cast("double"))
