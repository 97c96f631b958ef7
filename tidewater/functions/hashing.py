"""The producer's postcode pseudonym: MD5 of the text, read as a 128-bit integer."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**64 written as HIGH * 10**10 + LOW, so that a 128-bit value can be rebuilt from its
# two 64-bit halves in DECIMAL(38, 0) arithmetic without overflow.
_TWO64_HIGH = Decimal(1844674407)
_TWO64_LOW = Decimal(3709551616)
_TEN10 = Decimal(10 ** 10)


def md5_decimal(text) -> Column:
    """Decimal digits of MD5(UTF-8 bytes of ``text``) as an unsigned big-endian integer.

    Up to 39 digits, no leading zeros. NULL in, NULL out. This is an unsalted hash and
    can be reversed by hashing candidate values; it is not anonymisation.
    """
    c = F.col(text) if isinstance(text, str) else text
    hexd = F.md5(c)
    hi = F.conv(F.substring(hexd, 1, 16), 16, 10).cast("decimal(20,0)")
    lo = F.conv(F.substring(hexd, 17, 16), 16, 10).cast("decimal(20,0)")
    # value = hi * 2**64 + lo = (hi * HIGH + t div 10**10) * 10**10 + t mod 10**10
    t = hi * F.lit(_TWO64_LOW) + lo
    upper = hi * F.lit(_TWO64_HIGH) + F.floor(t / F.lit(_TEN10))
    lower = F.pmod(t, F.lit(_TEN10)).cast("decimal(10,0)").cast("string")
    digits = F.when(upper == 0, lower).otherwise(
        F.concat(upper.cast("decimal(38,0)").cast("string"), F.lpad(lower, 10, "0")))
    return F.when(c.isNotNull(), digits)
