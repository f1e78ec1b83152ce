"""Hash-based set comparison that avoids collecting the elements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bit_xor, count, lit, struct, xxhash64


def fingerprint(*columns: str) -> Column:
    """Aggregate distinct elements into an order-independent fingerprint, so equal sets of any size compare equal.

    The result holds the count and a 128-bit hash. It is partially aggregated before the shuffle, so a large set is
    never collected in a single task.
    """
    hashes = [
        bit_xor(xxhash64(lit(salt), *columns)).alias(salt) for salt in ("high", "low")
    ]
    return struct(count("*").alias("size"), *hashes)
