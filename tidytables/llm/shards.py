"""Documents shuffled into shards, in two passes that never hold more than a bucket in memory.

The first pass scatters the records over buckets of a size that fits into a task, by
seeded hashes.  The second puts each bucket into random order (a Fisher-Yates shuffle)
and writes it.  A shard is its buckets one after the other.

Which shard a document is in depends on its id and the number of shards alone: each shard
draws a number for the id and the highest one gets it.  So one more shard takes documents
from all others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytables.session import stored

#: Bytes of text in one bucket, and in one task, about.
BUCKET_BYTES = 4 << 20
TASK_BYTES = 32 << 20


def _draw(key: Column, shard: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), shard.cast("int"), key)


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard of a key among ``shards``; null keys share one."""
    draws = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(_draw(key, s, seed).alias("draw"), s.alias("shard")))
    return F.array_max(draws)["shard"]


def shuffled_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """All documents with their ``shard`` and, counted from 0 in each shard, their ``slot``.

    Every row of ``docs`` comes back once with its columns unchanged, copies and rows
    without id or text included.  ``docs`` has no columns named ``shard`` or ``slot``; an
    empty table gives an empty one.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 64
    total = docs.agg(F.sum(size.cast("long")).alias("s")).first()["s"] or 0
    buckets = total // (shards * BUCKET_BYTES) + 1
    # Copies and rows of one id may be any number, so the bucket is drawn for the row, not for its content.
    scattered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc"))
    scattered = scattered.select(
        shard_of(F.col("doc")[key], shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), "row"), F.lit(buckets)).alias("bucket"),
        F.struct("row", "doc").alias("record"),
    )
    dealt = scattered.repartition(int(total // TASK_BYTES) + 1, "shard", "bucket")
    whole = dealt.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("record")).alias("records"))
    mixed = whole.select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("place", "record"))
    written = stored(mixed.select("shard", "bucket", "place", "record.doc"), "shuffled-buckets")
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    placed = written.join(starts, ["shard", "bucket"])
    return placed.select("doc.*", "shard", (F.col("start") + F.col("place")).alias("slot"))


def write_shards(documents: DataFrame, path: str) -> None:
    """Write what ``shuffled_shards`` returns as Parquet, a folder for each shard, in slot order."""
    ordered = documents.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
