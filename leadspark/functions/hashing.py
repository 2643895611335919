"""Seeded, reproducible hash keys.

A row's key is the MD5 of ``'<seed>:<id>'``; its first 16 hex digits, read
as an unsigned 64-bit number, order rows for splits and samples.  Because a
fixed-width lower-case hex string sorts like the number it encodes, the
string itself is used as the sort key.  The same key is easy to compute in
any SQL engine, which keeps splits reproducible outside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(id_col: Column | str, seed: str | int = 42) -> Column:
    """First 16 hex digits of md5('<seed>:<id>'), sortable as text."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string"))), 1, 16)


def hash_uniform(id_col: Column | str, seed: str | int = 42) -> Column:
    """The hash key divided by 2^64: a reproducible draw in [0, 1)."""
    key = hash_key(id_col, seed)
    hi = F.conv(F.substring(key, 1, 8), 16, 10).cast("double")
    lo = F.conv(F.substring(key, 9, 8), 16, 10).cast("double")
    return hi / F.lit(4294967296.0) + lo / F.lit(18446744073709551616.0)
