"""Keyed pseudonyms: HMAC-SHA-256 from Spark's own hash functions."""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def hmac_sha256(text: str, key: str) -> Column:
    """The HMAC-SHA-256 of a text column's UTF-8 bytes under ``key``, as lower-case hex. NULL stays
    NULL. The plan of the query holds bytes made from the key, so plans and event logs of such a job
    are as secret as the key."""
    secret = key.encode()
    secret = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret)) for pad in (0x36, 0x5C))
    message = F.sha2(F.concat(inner, F.col(text).cast("binary")), 256)
    return F.sha2(F.concat(outer, F.unhex(message)), 256)
