"""Tables that change together: a reader sees a whole publish or none of it.

Rows are written first, to folders of their own that nothing refers to yet.  Then
one small file, ``_snapshots/<number>.json``, names the folders of every table and
is moved into place; the file with the highest number is the present state.  A
writer that stops before that move has changed nothing, and a reader that took a
:class:`Snapshot` earlier keeps reading the same rows.

A table can be cut into buckets by a hash of its key.  ``merge`` then rewrites
only the buckets that new rows fall into; the others keep their files.

One writer at a time.  Folders that no snapshot in use names can be expired with
the storage's lifecycle rules; nothing is removed here.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.sources.storage import _fs, _rename

#: Rows of one bucket when a table gets its buckets; they are cut anew when it holds four times as many.
BUCKET_ROWS = 500_000
GROWTH = 4


@dataclass(frozen=True)
class Stored:
    """Where a table's rows lie: one folder for each bucket, below the store's root."""

    schema: str
    folders: dict[str, str] = field(default_factory=dict)
    buckets: int = 1
    rows: int = 0


@dataclass(frozen=True)
class Snapshot:
    """The tables of a store as they were published together, and the writer's notes."""

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, Stored] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def table(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a table, or of some of its buckets."""
        stored = self.tables[name]
        schema = T.StructType.fromJson(json.loads(stored.schema))
        wanted = stored.folders.values() if buckets is None else [stored.folders[str(b)] for b in buckets if str(b) in stored.folders]
        paths = [f"{self.root}/{folder}" for folder in wanted]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def latest(spark: SparkSession, root: str) -> Snapshot:
    """The present state of the store at ``root``; without tables if nothing was published."""
    root = root.rstrip("/")
    fs, folder = _fs(spark, f"{root}/_snapshots")
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("_")]
    if not numbers:
        return Snapshot(spark, root)
    stream = fs.open(_fs(spark, f"{root}/_snapshots/{max(numbers)}.json")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    found = json.loads(text)
    return Snapshot(spark, root, max(numbers), {k: Stored(**v) for k, v in found["tables"].items()}, found["notes"])


def publish(before: Snapshot, tables: dict[str, Stored], **notes: Any) -> Snapshot:
    """Make written tables, and notes about them, the present state; other tables stay."""
    after = replace(before, number=before.number + 1, tables=before.tables | tables, notes=before.notes | notes)
    text = json.dumps({"tables": {k: v.__dict__ for k, v in after.tables.items()}, "notes": after.notes})
    waiting = f"{after.root}/_snapshots/_{uuid.uuid4().hex}"
    fs, path = _fs(after.spark, waiting)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()
    _rename(after.spark, waiting, f"{after.root}/_snapshots/{after.number}.json")
    return after


def _folder(table: str) -> str:
    return f"{table}/{uuid.uuid4().hex[:12]}"


def write(at: Snapshot, name: str, df: DataFrame) -> Stored:
    """Write a whole table, to be published in place of the one of that name."""
    folder = _folder(name)
    df.write.parquet(f"{at.root}/{folder}")
    return Stored(df.schema.json(), {"0": folder})


def bucket(key: Iterable[str], buckets: int) -> Column:
    """The bucket of a row's key."""
    return F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")


def merge(at: Snapshot, name: str, fresh: DataFrame, key: list[str], combine: Callable[[DataFrame], DataFrame]) -> tuple[Stored, list[int]]:
    """Write the buckets of a table that ``fresh`` has keys of, to be published; also return their numbers.

    ``combine`` gets the stored rows of these buckets together with the fresh ones and
    returns the rows to keep; rows of one key are always in one bucket.  Buckets are
    cut anew, and all written, when the table has outgrown them.
    """
    old = at.tables.get(name)
    buckets = old.buckets if old else 1
    counts = {r["b"]: r["n"] for r in fresh.groupBy(bucket(key, buckets).alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = sum(counts.values()) + (old.rows if old else 0)
    touched = sorted(counts)
    if old is None or rows > GROWTH * BUCKET_ROWS * buckets:
        buckets = math.ceil(rows / BUCKET_ROWS) or 1
        touched = list(range(buckets))
        stored, kept = (at.table(name) if old else None), {}
    else:
        stored, kept = at.table(name, touched), {b: f for b, f in old.folders.items() if int(b) not in counts}
    merged = combine(fresh if stored is None else stored.unionByName(fresh, allowMissingColumns=True))
    folder = _folder(name)
    # Even parts: small buckets share a task and a large one is split.
    cut = merged.withColumn("_bucket", bucket(key, buckets)).hint("rebalance", "_bucket")
    cut.write.partitionBy("_bucket").parquet(f"{at.root}/{folder}")
    fs, path = _fs(at.spark, f"{at.root}/{folder}")
    names = [f.getPath().getName() for f in fs.listStatus(path)]
    kept |= {n.partition("=")[2]: f"{folder}/{n}" for n in names if n.startswith("_bucket=")}
    written = Stored(merged.schema.json(), kept, buckets)
    return replace(written, rows=replace(at, tables={name: written}).table(name).count()), touched
