"""Submitted tables as headed CSV files, and a table partitioned by submission name.

CSV is written in the RFC 4180 style (doubled quotes, quoted line breaks,
padding kept) with the row index as an unnamed first column, one folder per
file name.  Every table keeps its own column names, so files in one store may
differ in their headers; all are written by one job, tables without rows
included.  A table with fixed columns is read back with an explicit schema and
``FAILFAST``, so titles such as ``NA`` or ``1917`` stay text and a bad number
fails the load instead of turning into null; tables of any columns come back as
lists of names and cells.

The film table is Parquet partitioned by a string column ``submission``;
loading a name replaces that partition only, and readers declare the column as a string so ``007`` stays
``007`` and a filter on it prunes to one folder.  A partition without rows holds
one row whose ``row_id`` is null, which readers leave out: a partition can then be
emptied in the same job that fills others.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.functions.text import SAFE_KEY_PATTERN
from tidytables.operators.joins import lookup_join
from tidytables.session import stored
from tidytables.sources.partitions import local_path, parquet_rows, partition_keys, read_partitions, write_partitions
from tidytables.sources.storage import path_exists

# Rows of one key written by one task at most; a larger key is split over
# several tasks (and part files) in its folder.
ROWS_PER_WRITE_TASK = 200_000

CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# Header names made of these characters are written without quotes.
PLAIN_NAME_PATTERN = r"^[A-Za-z0-9_ .-]+\z"
# A header line: no name for the index, then names that are not empty.
HEADER_PATTERN = r'^(?:,(?:[A-Za-z0-9_ .-]++|"(?:[^"]|"")++"))++\z'

FILM_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lead_actor", T.StringType()),
        T.StructField("rating", T.LongType()),
        T.StructField("submission", T.StringType()),
    ]
)
FILM_COLUMNS = ["submission", "row_id", "name", "lead_actor", "rating"]


def check_key(key: str) -> str:
    """Refuse a storage key that is not ``[A-Za-z0-9][A-Za-z0-9._-]*``."""
    if not isinstance(key, str) or not re.match(SAFE_KEY_PATTERN.replace(r"\z", r"\Z"), key):
        raise ValueError(f"unsafe storage key {key!r}")
    return key


def _clustered(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Gather each key's rows into few tasks before a partitioned write.

    Without this every task writes a file into every key folder it holds
    rows of.  Keys are hashed together with a chunk number of
    ``ROWS_PER_WRITE_TASK`` rows, so a key holding a large share of the rows
    is still spread over many tasks.  The number of tasks is left to adaptive
    execution, so that it follows the size of the data.
    """
    chunk = F.coalesce(F.floor(F.col(order_col) / F.lit(ROWS_PER_WRITE_TASK)), F.lit(0))
    return df.repartition(F.col(key_col), chunk).sortWithinPartitions(key_col, order_col)


def _field(c: Column) -> Column:
    """One CSV field; null and empty text are empty, all other text is quoted."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(quoted)


def _name(c: Column) -> Column:
    """A header name, quoted only where it has to be."""
    return F.when(c.rlike(PLAIN_NAME_PATTERN), c).otherwise(_field(c))


def write_csv_tables(rows: DataFrame, headers: DataFrame, root: str) -> None:
    """Store tables of any columns as headed CSV under ``<root>/<key column>=<key>``.

    ``headers`` has one row per table: its key and the array of its column names.
    ``rows`` has the same key column, a row index and the array of the row's cells as
    text, in header order.  Only the folders of keys in ``headers`` are replaced.

    Rows go to tasks by key, and those of one key beyond ``ROWS_PER_WRITE_TASK``
    to several tasks; each task starts its file of a key with the header.
    """
    key, index, cells = rows.columns
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    to_task = lambda chunk: F.pmod(F.xxhash64(key) + chunk, F.lit(tasks)).cast("int").alias("_task")
    chunk = F.floor(F.col(index) / ROWS_PER_WRITE_TASK)
    lines = rows.select(
        key,
        to_task(chunk),
        F.col(index).alias("_at"),
        F.concat(F.col(index).cast("string"), F.lit(","), F.array_join(F.transform(cells, _field), ",")).alias("line"),
    )
    names = headers.toDF(key, "_names")
    # Every table has a first file; only large ones have more.
    more = rows.where(chunk != 0).select(key, to_task(chunk)).distinct().join(names, key)
    first = names.select(key, to_task(F.lit(0)), "_names")
    heads = first.union(more.select(first.columns)).dropDuplicates([key, "_task"]).select(key, "_task", F.lit(None).cast("long").alias("_at"), F.concat(F.lit(","), F.array_join(F.transform("_names", _name), ",")).alias("line"))
    out = lines.unionByName(heads).repartitionById(tasks, F.col("_task")).sortWithinPartitions(key, F.col("_at").asc_nulls_first()).select(key, "line")
    write_partitions(out, root, key, "text")


def write_csv_files(
    df: DataFrame,
    root: str,
    key_col: str,
    index_col: str,
    columns: Iterable[str],
    keys: DataFrame | None = None,
) -> None:
    """Store each key's rows as a headed CSV with the same ``columns`` for every key.

    Only the folders of keys in ``df``, or in ``keys`` (whose tables may have no
    rows), are replaced.  Empty strings are written as empty fields, so they
    read back as null, like nulls.
    """
    cols = list(columns)
    rows = df.select(key_col, index_col, F.array(*[F.col(c).cast("string") for c in cols]))
    keys = (df if keys is None else keys).select(key_col).distinct()
    write_csv_tables(rows, keys.withColumn("_names", F.array(*map(F.lit, cols))), root)


def _key_paths(spark: SparkSession, root: str, key_col: str, keys: Iterable[str]) -> list[str]:
    paths = [f"{root}/{key_col}={check_key(k)}" for k in keys]
    return [p for p in paths if path_exists(spark, p)]


def read_csv_files(
    spark: SparkSession,
    root: str,
    key_col: str,
    schema: T.StructType,
    keys: Iterable[str] | None = None,
) -> DataFrame:
    """Read stored CSV files back with an explicit schema (bound by position).

    ``schema`` lists the file's columns, index first; the key column is
    added as a string.  With ``keys`` only those folders are listed and read.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(key_col, T.StringType())])
    paths = [root] if keys is None else _key_paths(spark, root, key_col, keys)
    if not paths or not path_exists(spark, root):
        return spark.createDataFrame([], full)
    index, *cells = schema.fields
    if keys is None and local_path(spark, root) and all(isinstance(f.dataType, T.StringType) for f in cells):
        wrong = F.raise_error(F.concat(F.lit(f"not {len(cells)} columns in the file of "), key_col)).cast("boolean")
        table = _local_csv_tables(spark, root, key_col).where(F.when(F.size("cells") == len(cells), True).otherwise(wrong))
        row_id = F.col("row_id").cast(index.dataType).alias(index.name)
        return table.select(row_id, *[F.get("cells", F.lit(i)).alias(f.name) for i, f in enumerate(cells)], key_col)
    reader = spark.read.schema(full).options(**CSV_READ_OPTIONS).option("basePath", root)
    return reader.csv(paths)


def _csv_rows() -> Callable[[str], Iterator[pa.Table]]:
    """Reads a stored CSV file: ``row_id``, ``names`` and ``cells`` of every row."""
    texts = pa.list_(pa.string())
    schema = pa.schema({"row_id": pa.int64(), "names": texts, "cells": texts})

    def read(path: str) -> Iterator[pa.Table]:
        csv.field_size_limit(sys.maxsize)
        with open(path, encoding="utf-8", newline="") as file:
            lines = csv.reader(file, strict=True)
            names = next(lines)[1:]
            for rows in batched(lines, 1000):
                if any(len(row) != len(names) + 1 for row in rows):
                    raise ValueError(f"a row of {path} has other columns than its header")
                cells = [[cell or None for cell in row[1:]] for row in rows]
                yield pa.table([[int(row[0]) for row in rows], [names] * len(rows), cells], schema=schema)

    return read


def _local_csv_tables(spark: SparkSession, root: str, key_col: str) -> DataFrame:
    """All CSV tables stored on local storage, as ``read_csv_tables`` gives them."""
    texts = T.ArrayType(T.StringType())
    columns = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("names", texts), T.StructField("cells", texts)])
    return read_partitions(spark, root, key_col, columns, _csv_rows()).select(key_col, *columns.names)


def read_csv_tables(spark: SparkSession, root: str, key_col: str, keys: Iterable[str] | None = None) -> DataFrame:
    """Stored CSV tables of any columns: key, ``row_id``, ``names`` and ``cells`` (both arrays) per row.

    Cells are text, null where a field is empty.  The column names come from each
    file's own header, the one line without a row index.
    """
    paths = [root] if keys is None else _key_paths(spark, root, key_col, keys)
    key = T.StructField(key_col, T.StringType())
    if not paths or not path_exists(spark, root):
        return spark.createDataFrame([], f"{key_col} string, row_id long, names array<string>, cells array<string>")
    if keys is None and local_path(spark, root):
        return stored(_local_csv_tables(spark, root, key_col), "csv-tables")
    reader = spark.read.option("basePath", root)
    # Other lines that look like a header can only make the width too large.
    lines = reader.schema(T.StructType([T.StructField("value", T.StringType()), key])).text(paths).where(F.col("value").rlike(HEADER_PATTERN))
    width = lines.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","))))).first()[0] or 0
    columns = [f"_{i}" for i in range(width + 1)]
    fields = T.StructType([T.StructField(c, T.StringType()) for c in columns] + [key])
    options = CSV_READ_OPTIONS | {"header": "false", "mode": "PERMISSIVE", "maxColumns": width + 1}
    table = reader.schema(fields).options(**options).csv(paths).select(key_col, "_0", F.array(*columns[1:]).alias("_all"))
    # Stored, as opening one file per key again for every use takes longer than all else.
    table = stored(table, "csv-tables")
    named = F.filter("_all", lambda c: c.isNotNull()).alias("names")
    headers = table.where("_0 is null").select(F.col(key_col).alias("_key"), named).distinct()
    rows = lookup_join(table.where("_0 is not null"), headers, key_col, "_key", "inner")
    return rows.select(key_col, F.col("_0").cast("long").alias("row_id"), "names", F.slice("_all", 1, F.size("names")).alias("cells"))


def stored_keys(spark: SparkSession, root: str, key_col: str) -> DataFrame:
    """The keys of all stored CSV tables, those without rows included."""
    schema = T.StructType([T.StructField("value", T.StringType()), T.StructField(key_col, T.StringType())])
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema).select(key_col)
    if local_path(spark, root):
        return partition_keys(spark, root, key_col).select(key_col)
    return spark.read.schema(schema).text(root).select(key_col).distinct()


def replace_partitions(df: DataFrame, table_root: str, part_col: str, keys: DataFrame | None = None) -> None:
    """Replace the partitions of ``table_root`` present in ``df``, or in ``keys``.

    The first column of ``df`` is the row's number.  A key of ``keys`` without rows
    is emptied.  Other partitions are not touched.  New partition folders are staged and
    swapped in when all are written, so a failed task leaves the table as it was.
    """
    order_col = next(f.name for f in df.schema.fields if f.name != part_col)
    if keys is not None:
        without = keys.select(part_col).join(df.select(part_col).distinct(), part_col, "left_anti")
        df = df.unionByName(without, allowMissingColumns=True)
    write_partitions(_clustered(df, part_col, order_col), table_root, part_col, "parquet")


def read_partitioned(
    spark: SparkSession, table_root: str, schema: T.StructType, part_col: str, keys: Iterable[str] | None = None
) -> DataFrame:
    """Read a partitioned table with the partition column declared as in ``schema``.

    With ``keys`` only the folders of those partitions are listed and read,
    so the cost does not grow with the number of other partitions.
    """
    if not path_exists(spark, table_root):
        return spark.createDataFrame([], schema)
    paths = [table_root] if keys is None else _key_paths(spark, table_root, part_col, keys)
    if not paths:
        return spark.createDataFrame([], schema)
    if keys is None and local_path(spark, table_root):
        columns = T.StructType([f for f in schema.fields if f.name != part_col])
        table = read_partitions(spark, table_root, part_col, columns, parquet_rows(columns)).select(*schema.names)
    else:
        table = spark.read.schema(schema).option("basePath", table_root).parquet(*paths)
    return table.where("row_id is not null")


def read_films(spark: SparkSession, table_root: str, keys: Iterable[str] | None = None) -> DataFrame:
    """The film table (or the named partitions), columns in their published order."""
    return read_partitioned(spark, table_root, FILM_TABLE_SCHEMA, "submission", keys).select(*FILM_COLUMNS)
