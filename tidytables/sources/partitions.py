"""Tables partitioned by a key with very many values, one folder per value.

Hadoop's local file system starts a process for every file and folder that it makes, to
set permissions, and Spark takes milliseconds to list and open each file; with a folder
per key that takes far longer than the data.  On such storage (a disk or a mount that all
executors share) the tasks write and read their files themselves.  Any other storage gets
Spark's own partitioned writes and reads.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidytables.session import stored_for_now
from tidytables.sources.storage import _fs, _parent_and_name, _remove_own, _rename, path_exists

# Characters that Spark spells as %XX in the name of a partition's folder.
ESCAPED = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Rows and bytes after which a task hands on what it has read of many small files.
ROWS_AT_ONCE, BYTES_AT_ONCE = 10_000, 16_000_000


def write_partitions(df: DataFrame, root: str, key: str, fmt: str) -> None:
    """Write ``df`` as ``text`` or ``parquet`` under ``<root>/<key>=<value>``, replacing only the values in ``df``.

    Each task must hold the rows of a value one after the other.  All folders are staged
    first, so a failed task leaves the table as it was; those replaced are moved aside
    to ``_replaced-<name>-<id>`` beside the table.
    """
    spark = df.sparkSession
    if local_path(spark, root) is None:
        _written_by_spark(df, root, key, fmt)
        return
    parent, name = _parent_and_name(root)
    tag = uuid.uuid4().hex[:12]
    staging, aside = f"{parent}/_staging-{name}-{tag}", f"{parent}/_replaced-{name}-{tag}"
    done = lambda: None
    try:
        files = df.mapInArrow(_file_writer(local_path(spark, staging), key, fmt), "folder string")
        folders, done = stored_for_now(files, "written-partitions")
        if not path_exists(spark, root):
            if path_exists(spark, staging):
                _rename(spark, staging, root)
            return
        move = _folder_mover(*(local_path(spark, p) for p in (staging, root, aside)))
        folders.distinct().mapInArrow(move, "folder string").write.format("noop").mode("overwrite").save()
    finally:
        done()
        _remove_own(spark, staging)


def _written_by_spark(df: DataFrame, root: str, key: str, fmt: str) -> None:
    """Spark's partitioned write; a new table has nothing to replace and needs no swap of folders."""
    if path_exists(df.sparkSession, root):
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = df.write.mode("errorifexists")
    writer.partitionBy(key).format(fmt).save(root)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it; null on storage other than a file system of the machines."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _file_writer(root: str, key: str, fmt: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Writes each run of a key's rows to one file and returns the names of the folders.

    The helpers are local, so that they travel with the task and executors need no copy of the library.
    """
    text = fmt == "text"

    def folder_of(value: str | None) -> str:
        """The name of a value's folder, as Spark's readers expect it."""
        if value is None or value == "":
            return f"{key}={NO_VALUE}"
        return f"{key}=" + ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", str(value))

    def put(file, rows: pa.RecordBatch) -> None:
        if text:
            file.writelines(f"{line or ''}\n" for line in rows.column(0).to_pylist())
        else:
            file.write_batch(rows)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.{'txt' if text else fmt}"
        unfinished = f"_{name}-{task.taskAttemptId()}"
        file, folder = None, None

        def finish() -> None:
            file.close()
            # A task that runs twice puts the same file in the same place.
            os.replace(f"{root}/{folder}/{unfinished}", f"{root}/{folder}/{name}")

        for batch in batches:
            rows, opened, start = batch.drop_columns([key]), [], 0
            runs = pc.run_end_encode(batch.column(key))
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if folder_of(value) != folder:
                    if file:
                        finish()
                    folder = folder_of(value)
                    os.makedirs(f"{root}/{folder}", exist_ok=True)
                    path = f"{root}/{folder}/{unfinished}"
                    file = open(path, "w", encoding="utf-8", newline="") if text else pq.ParquetWriter(path, rows.schema)
                    opened.append(folder)
                put(file, rows.slice(start, end - start))
                start = end
            yield pa.RecordBatch.from_pydict({"folder": pa.array(opened, pa.string())})
        if file:
            finish()

    return write


def _folder_mover(staging: str, root: str, aside: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Puts staged folders in the place of those of the same name, which are moved aside."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(aside, exist_ok=True)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                # Gone if an earlier attempt of this task has moved it.
                if os.path.exists(f"{staging}/{folder}"):
                    if os.path.exists(f"{root}/{folder}"):
                        os.rename(f"{root}/{folder}", f"{aside}/{folder}")
                    os.rename(f"{staging}/{folder}", f"{root}/{folder}")
            yield batch

    return move


def partition_keys(spark: SparkSession, root: str, key: str) -> DataFrame:
    """``folder`` and ``key`` of every partition of a table on local storage; only names are listed."""
    path = local_path(spark, root)

    def folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            found = [f for f in os.listdir(path) if f.startswith(f"{key}=")]
            values = [f.partition("=")[2] for f in found]
            keys = pa.array([None if v == NO_VALUE else unquote(v) for v in values], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), keys], ["folder", key])

    schema = T.StructType([T.StructField("folder", T.StringType()), T.StructField(key, T.StringType())])
    return spark.range(0, 1, 1, 1).mapInArrow(folders, schema)


def read_partitions(
    spark: SparkSession, root: str, key: str, columns: T.StructType, read: Callable[[str], Iterator[pa.Table]]
) -> DataFrame:
    """The rows of every file of a table on local storage: ``columns``, then ``key``.

    ``read`` gives the rows of the file at a path, a bounded number at a time.  Files are
    dealt to the tasks one by one, so those of a large partition are read by many.
    """
    path, tasks = local_path(spark, root), 2 * spark.sparkContext.defaultParallelism
    of_key = T.StructField(key, T.StringType())

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (f"{path}/{folder}/{name}", value)
                for folder, value in zip(*(c.to_pylist() for c in batch.columns))
                for name in os.listdir(f"{path}/{folder}")
                if name[0] not in "._"
            ]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["file", key])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n, size = [], 0, 0
        for batch in batches:
            for file, value in zip(*(c.to_pylist() for c in batch.columns)):
                for part in read(file):
                    waiting.append(part.append_column(key, pa.repeat(pa.scalar(value, pa.string()), len(part))))
                    n, size = n + len(part), size + part.nbytes
                    if n >= ROWS_AT_ONCE or size >= BYTES_AT_ONCE:
                        yield from pa.concat_tables(waiting).combine_chunks().to_batches()
                        waiting, n, size = [], 0, 0
        if waiting:
            yield from pa.concat_tables(waiting).combine_chunks().to_batches()

    listed = partition_keys(spark, root, key).repartition(tasks).mapInArrow(files, T.StructType([T.StructField("file", T.StringType()), of_key]))
    return listed.repartition(tasks).mapInArrow(rows, T.StructType([*columns.fields, of_key]))


def parquet_rows(columns: T.StructType) -> Callable[[str], Iterator[pa.Table]]:
    """Reads ``columns`` of a Parquet file by name; one that the file lacks is null."""
    wanted = to_arrow_schema(columns)

    def read(path: str) -> Iterator[pa.Table]:
        # With a few rows a file, looking up its file system and reading ahead take longer than the rows.
        with pa.OSFile(path) as source, pq.ParquetFile(source, pre_buffer=False) as file:
            stored = file.schema_arrow
            there = [n for n in wanted.names if n in stored.names]
            for batch in file.iter_batches(columns=there, use_threads=False):
                if stored.equals(wanted):
                    yield pa.Table.from_batches([batch])
                    continue
                column = lambda f: batch.column(f.name).cast(f.type) if f.name in there else pa.nulls(len(batch), f.type)
                yield pa.table([column(f) for f in wanted], schema=wanted)

    return read
