"""Exact medians per key, however many values a key has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytables.session import stored


def exact_medians(counts: DataFrame, key: str, value: str, n: str) -> DataFrame:
    """Per ``key``: the middle value, or the mean of the two middle ones (``median``).

    ``counts`` has one row per key and distinct value, with the number ``n`` of times it
    occurs.  Rows with a null value are left out, and so are keys that have no others.

    The rows are cut into ranges of key and value, so a key with very many values lies in
    many ranges.  Running counts are taken within each range; those of the ranges before
    it, one number for each range of a key, are added to them.
    """
    ranged = counts.where(F.col(value).isNotNull()).select(key, value, n).repartitionByRange(key, value)
    # Stored, as a range must not be cut anew once its number is known.
    ranged = stored(ranged.withColumn("_range", F.spark_partition_id()), "value-ranges")
    sizes = ranged.groupBy(key, "_range").agg(F.min(value).alias("_from"), F.sum(n).alias("_size"))
    before = Window.partitionBy(key).orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        key, "_range",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
        F.sum("_size").over(Window.partitionBy(key)).alias("_total"),
    )
    within = Window.partitionBy(key, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.col("_before") + F.col("_running")
    placed = ranged.withColumn("_running", F.sum(n).over(within)).join(starts, [key, "_range"])
    placed = placed.select(key, value, (last - F.col(n) + 1).alias("_first"), last.alias("_last"), "_total")
    holds = lambda place: place.between(F.col("_first"), F.col("_last"))
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1
    middle = placed.where(holds(lower) | holds(upper))
    return middle.groupBy(key).agg(((F.min(value) + F.max(value)) / 2).alias("median"))
