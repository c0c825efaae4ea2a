"""Lookup joins with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Left rows without a key match nothing; they are spread over so many shuffle keys.
NULL_BUCKETS = 1024

# A lookup side is broadcast only when it has at most this many rows ...
DEFAULT_BROADCAST_ROWS = 2_000_000
# ... and at most this many bytes of payload.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _row_bytes(df: DataFrame):
    """Exact payload size of a row: string bytes plus 8 per other field."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
        elif isinstance(f.dataType, T.ArrayType):
            parts.append(F.coalesce(F.octet_length(F.to_json(F.col(f.name))), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total


def fits_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> bool:
    """Measure whether ``df`` is small enough to broadcast.

    One distributed aggregate (partial counts per task, merged once) gives
    the exact row count and payload bytes; nothing but two numbers reaches
    the driver.
    """
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    n, b = probe["n"], probe["b"] or 0
    return n <= max_rows and b <= max_bytes


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    measure: bool = True,
) -> DataFrame:
    """Equi-join ``left`` to a lookup table on differently named keys, keeping both keys.

    Plain ``==`` semantics: a null key matches nothing, and a key present twice
    on the right gives two rows.  The right side gets a broadcast hint only after
    its size is measured.  Otherwise Spark shuffles both sides, and adaptive
    execution splits partitions that a hot key makes large.  Either way the plan
    is one join, so the left side may be a stream.  With ``measure=False`` (for a
    right side that is costly to compute twice, such as an aggregate) no probe
    runs: adaptive execution sees the right side's exact size once its shuffle is
    written and broadcasts it if it is small.

    Left rows with a null key carry a second key made from the row itself, so
    that they do not all meet in one task.
    """
    if measure and fits_broadcast(right, max_rows, max_bytes):
        return left.join(F.broadcast(right), left[left_on] == right[right_on], how)
    spread = F.when(F.col(left_on).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(NULL_BUCKETS))).otherwise(F.lit(0))
    spread_left = left.withColumn("_spread_l", spread.cast("long"))
    spread_right = right.withColumn("_spread_r", F.when(F.col(right_on).isNotNull(), F.lit(0).cast("long")))
    on = (spread_left[left_on] == spread_right[right_on]) & (F.col("_spread_l") == F.col("_spread_r"))
    return spread_left.join(spread_right, on, how).drop("_spread_l", "_spread_r")
