"""Stored stage tables: a key maps to one Parquet location under a root.

``write_table`` never leaves a half-written table behind: the new table is
written to a sibling staging folder (``_staging-<id>``, which readers of the
parent ignore) and moved into place only after the write succeeded.  The
table it replaces is moved aside to ``_replaced-<name>-<id>`` rather than
deleted; if the writer stops before the new one takes its place, the next read
or write completes the move.  Expire those folders
with the storage's lifecycle rules.  On object stores a folder rename is not
atomic, and two writers of one key at the same time are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, key: str | Sequence[str]) -> str:
    """``<root>/<seg>/.../<last>.parquet`` for a key of path segments."""
    segments = [key] if isinstance(key, str) else list(key)
    if not segments or any(not s or "/" in s or s in (".", "..") for s in segments):
        raise ValueError(f"bad table key {key!r}")
    return "/".join([root.rstrip("/"), *segments[:-1], f"{segments[-1]}.parquet"])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created in the same call (a failed staging write)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def recover(spark: SparkSession, path: str) -> None:
    """Finish a replacement that stopped between its two moves.

    The old table is moved aside only after the new one is written in full, so if
    ``path`` is gone and both copies of one replacement lie beside it, the new one
    takes its place.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return
    parent, name = _parent_and_name(path)
    aside = fs.globStatus(_fs(spark, f"{parent}/_replaced-{name}-*")[1]) or []
    for old in aside:
        staging = f"{parent}/_staging-{name}-{old.getPath().getName().rpartition('-')[2]}"
        if path_exists(spark, staging):
            _rename(spark, staging, path)
            return


def _parent_and_name(path: str) -> tuple[str, str]:
    parent, _, name = path.rstrip("/").rpartition("/")
    return parent, name


def write_path(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Replace the dataset at ``path`` with ``df``, through a staging folder."""
    spark = df.sparkSession
    parent, name = _parent_and_name(path)
    tag = uuid.uuid4().hex[:12]
    staging = f"{parent}/_staging-{name}-{tag}"
    try:
        df.write.mode("errorifexists").format(fmt).options(**options).save(staging)
    except Exception:
        _remove_own(spark, staging)
        raise
    recover(spark, path)
    if path_exists(spark, path):
        _rename(spark, path, f"{parent}/_replaced-{name}-{tag}")
    _rename(spark, staging, path)
    return path


def write_table(df: DataFrame, root: str, key: str | Sequence[str]) -> str:
    """Store ``df`` under ``key``, replacing the whole table there; returns its path."""
    return write_path(df, table_path(root, key))


def read_table(spark: SparkSession, root: str, key: str | Sequence[str]) -> DataFrame:
    """Scan the stored table of ``key``."""
    recover(spark, table_path(root, key))
    return spark.read.parquet(table_path(root, key))


def table_exists(spark: SparkSession, root: str, key: str | Sequence[str]) -> bool:
    """True when a complete table is stored under ``key``."""
    path = table_path(root, key)
    recover(spark, path)
    return path_exists(spark, f"{path}/_SUCCESS")
