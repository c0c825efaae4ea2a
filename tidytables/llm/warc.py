"""Fixity audit of web archives with Merkle trees.

Replicas of a WARC file hold the same records at the same offsets.  Records are
hashed, the hashes of one range of offsets make a leaf, and sixteen nodes make a
node of the next level, up to one root for each file.  Two replicas are compared
from the roots down, and only below nodes that differ, until the damaged records
are found.

The tree stands on offsets, not on record counts, so a file of any length is
spread over many tasks, and a lost record disturbs its own range only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytables.session import stored

#: Bytes of one leaf's range and children of one node, as powers of two.
RANGE_BITS = 20
FAN_BITS = 4


#: The namespace of UUIDs made from URLs (RFC 9562).
URL_NAMESPACE = "6ba7b8119dad11d180b400c04fd430c8"


def name_uuid(name: Column) -> Column:
    """The version 5 UUID of a name in the URL namespace."""
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE)), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    last = F.concat(variant, F.substring(digest, 18, 3))
    version = F.concat(F.lit("5"), F.substring(digest, 14, 3))
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), version, last, F.substring(digest, 21, 12))


def response_record(uri: Column, name: Column, fetched: Column, body: Column) -> Column:
    """A WARC/1.1 response record (binary) with a text body.

    ``name`` tells the record from all others; its id is made from it.
    ``fetched`` is the timestamp of the response.
    """
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"),
        name_uuid(name),
        F.lit(">\r\nWARC-Date: "),
        F.date_format(F.to_utc_timestamp(fetched, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "),
        F.coalesce(uri, F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(F.coalesce(body, F.lit(""))).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head, F.coalesce(body, F.lit("")), F.lit("\r\n\r\n")).cast("binary")


def record_digest(record: Column) -> Column:
    """The hash of a record; a null one has a digest of its own, unlike that of an empty one."""
    return F.coalesce(F.sha2(record.cast("binary"), 256), F.lit("none"))


def _by_place(digests: DataFrame) -> DataFrame:
    """One digest for each file and offset.

    Rows without a file or an offset have no place in an archive and are left
    out.  Records at one place, as after a repeated row, are taken together.
    """
    return (
        digests.where("file is not null and offset is not null")
        .groupBy("file", F.col("offset").cast("long").alias("offset"))
        .agg(F.array_join(F.sort_array(F.collect_list("digest")), " ").alias("digest"))
    )


def _parents(nodes: DataFrame, place: str, bits: int) -> DataFrame:
    """One node for each range of ``2 ** bits`` places: the hash of its children in order."""
    child = F.struct(F.col(place).alias("at"), "digest")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(child)), lambda c: F.concat_ws(":", c["at"], c["digest"])), ",")
    return nodes.groupBy("file", F.shiftright(place, bits).alias("node")).agg(F.sha2(joined, 256).alias("digest"))


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Nodes ``file, node, digest`` from the leaves to the roots."""
    levels = [stored(_parents(digests, "offset", RANGE_BITS), "merkle-leaves")]
    for _ in range(height):
        levels.append(_parents(levels[-1], "node", FAN_BITS))
    return levels


def _differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    both = left.withColumnRenamed("digest", "_l").join(right.withColumnRenamed("digest", "_r"), ["file", key], "full")
    return both.where(~F.col("_l").eqNullSafe(F.col("_r")))


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``file, offset, status``.

    Both have ``file, offset, record``; other columns are ignored.  ``status`` is
    ``changed``, ``missing`` (from the replica) or ``extra`` (only there).  Equal
    replicas, and two empty ones, give no rows.
    """
    return audit_digests(*(r.select("file", "offset", record_digest(F.col("record")).alias("digest")) for r in (primary, replica)))


def audit_digests(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """As ``audit``, for records of which only the ``digest`` is at hand (``file, offset, digest``)."""
    left, right = (stored(_by_place(r), "record-digests") for r in (primary, replica))
    last = left.select("offset").union(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    height = max(0, -(-max(0, int(last).bit_length() - RANGE_BITS) // FAN_BITS))
    trees = merkle_levels(left, height), merkle_levels(right, height)
    differing = _differing(trees[0][-1], trees[1][-1], "node").select("file", "node")
    for level in range(height - 1, -1, -1):
        above = differing.withColumnRenamed("node", "_up")
        below = [t[level].withColumn("_up", F.shiftright("node", FAN_BITS)).join(above, ["file", "_up"], "left_semi").drop("_up") for t in trees]
        differing = _differing(*below, "node").select("file", "node")
    ranges = stored(differing, "merkle-differences").withColumnRenamed("node", "_up")
    found = [d.withColumn("_up", F.shiftright("offset", RANGE_BITS)).join(ranges, ["file", "_up"], "left_semi").drop("_up") for d in (left, right)]
    status = F.when(F.col("_r").isNull(), "missing").when(F.col("_l").isNull(), "extra").otherwise("changed")
    return _differing(*found, "offset").select("file", "offset", status.alias("status"))
