"""Current tables kept up to date as person batches land.

Batches (``batch_id``) are merged in ascending order into a stored table that
starts empty.  The table holds the people as they were after every batch: each
version that was a person's newest after some batch, with the batch that replaced
it.  So a backlog of many batches is merged in one pass, and the table after each
of them can still be read.

Merging is associative and idempotent: late rows never replace newer versions, and
a batch merged twice changes nothing.  A step publishes the table together with the
list of its batches, so a restart skips them and a step that stopped half-way is
simply done again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidytables.operators import cleaning
from tidytables.operators.versions import instant, latest_per_key, latest_planet_versions
from tidytables.plans.people import HOMEWORLD_COLUMNS, join_homeworlds
from tidytables.session import job_root, landed
from tidytables.sources import snapshots

PEOPLE = "people_current"
HOMEWORLDS = "homeworlds_current"


def pending_batches(rows: DataFrame, applied: list[int]) -> list[int]:
    """Batch ids in ``rows`` that are not yet applied, ascending; one id per landing reaches the driver."""
    found = {r["batch_id"] for r in rows.select("batch_id").distinct().collect()}
    return sorted(found - {None, *applied})


def steps(batch_ids: list[int], batches_per_step: int | None) -> Iterator[list[int]]:
    """Consecutive groups of pending batches, in ascending order."""
    size = batches_per_step or max(len(batch_ids), 1)
    for i in range(0, len(batch_ids), size):
        yield batch_ids[i : i + size]


def of_batches(rows: DataFrame, step: list[int]) -> DataFrame:
    """The rows of some batches, filtered in the scan."""
    return rows.where(f"batch_id in ({', '.join(map(str, step))})")


def newest_after_each_batch(rows: DataFrame, key: str = "url") -> DataFrame:
    """Versions that were their key's newest after some batch, with the batch that replaced them.

    ``replaced_in`` is null for the version that is the newest now.  Rows are reduced
    to one for each key and batch first, so the window holds at most as many rows of a
    key as there are batches.
    """
    best = latest_per_key(rows.drop("replaced_in"), [key, "batch_id"], [instant("edited")])
    in_order = Window.partitionBy(key).orderBy("batch_id")
    before = F.max(instant("edited")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    newer = best.withColumn("_before", before).where(F.col("_before").isNull() | (instant("edited") > F.col("_before")))
    return newer.drop("_before").withColumn("replaced_in", F.lead("batch_id").over(in_order))


def after_batch(table: DataFrame, batch: int | None = None) -> DataFrame:
    """The merged table as it was after ``batch``; as it is now without one."""
    if batch is None:
        found = table.where("replaced_in is null")
    else:
        found = table.where((F.col("batch_id") <= batch) & (F.col("replaced_in").isNull() | (F.col("replaced_in") > batch)))
    return found.drop("replaced_in")


def merge_people(at: snapshots.Snapshot, rows: DataFrame, applied: list[int] | None = None) -> snapshots.Snapshot:
    """Merge person rows into the published current people; only buckets with changed people are written."""
    table, _ = snapshots.merge(at, PEOPLE, rows, ["url"], newest_after_each_batch)
    return snapshots.publish(at, {PEOPLE: table}, **({"applied": applied} if applied else {}))


def people_after(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """The current people that ``root`` holds, or held after ``batch``."""
    return after_batch(snapshots.latest(spark, root).table(PEOPLE), batch)


def people_incremental_upsert(
    spark: SparkSession, source_dir: str, root: str | None = None, batches_per_step: int | None = None
) -> DataFrame:
    """Merge landed person batches into the stored current people (one row per URL); return them.

    ``batches_per_step`` bounds how many pending batches one step merges (all by
    default); ``people_after`` reads the table as it was after any of them.
    """
    root = root or job_root(spark, "people_incremental_upsert")
    rows = landed(spark, source_dir, "person_records")
    rows = rows.select("url", *[c for c in rows.columns if c != "url"])
    at = snapshots.latest(spark, root)
    applied = at.notes.get("applied", [])
    for step in steps(pending_batches(rows, applied), batches_per_step):
        applied = [*applied, *step]
        at = merge_people(at, of_batches(rows, step), applied)
    return people_after(spark, root) if PEOPLE in at.tables else rows.limit(0)


def homeworlds_incremental_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None, batches_per_step: int | None = None
) -> DataFrame:
    """Keep the one-row-per-person homeworlds table up to date as person batches land.

    Only people with rows in a step are cleaned and joined to their planet; rows of
    other people stay as they were joined.  Batches are merged as in
    ``people_incremental_upsert``.
    """
    root = root or job_root(spark, "homeworlds_incremental_refresh")
    columns = ["url", "edited", "batch_id", "name", "homeworld", "mass"]
    rows = landed(spark, source_dir, "person_records").select(*columns)
    planets = latest_planet_versions(landed(spark, source_dir, "planet_records").select("url", "edited", "name"))

    def joined(people: DataFrame) -> DataFrame:
        clean = cleaning.clean_people(people, "null", skip=["url", "edited"])
        return join_homeworlds(clean.withColumnRenamed("url", "person_url"), planets, ["person_url", "edited", "batch_id"])

    at = snapshots.latest(spark, root)
    applied = at.notes.get("applied", [])
    for step in steps(pending_batches(rows, applied), batches_per_step):
        applied = [*applied, *step]
        fresh = joined(of_batches(rows, step))
        table, _ = snapshots.merge(at, HOMEWORLDS, fresh, ["person_url"], lambda all_rows: newest_after_each_batch(all_rows, "person_url"))
        at = snapshots.publish(at, {HOMEWORLDS: table}, applied=applied)
    now = after_batch(at.table(HOMEWORLDS)) if HOMEWORLDS in at.tables else joined(rows.limit(0))
    return now.select("person_url", *HOMEWORLD_COLUMNS)
