"""Ratings per film, kept correct while submissions replace one another.

Two tables are published together.  ``file_ratings`` has what every accepted
submission says of each film: its number of ratings and their sum.  ``film_ratings``
adds up what the submissions say that fill a partition now.  A step works out how the
files of its submissions changed, takes back what replaced ones had added, and
rewrites only the buckets of the films concerned.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytables.operators.joins import lookup_join
from tidytables.plans.submissions import cells_of, decide, submissions
from tidytables.session import job_root, stored
from tidytables.sources import snapshots

FILM = ["name", "lead_actor"]
FILM_RATINGS = "film_ratings"
FILE_RATINGS = "file_ratings"
APPLIED = "applied_submissions"


def _order() -> Column:
    return F.struct("submitted_at", "submission_id")


def submitted_ratings(log: DataFrame, cells: DataFrame) -> DataFrame:
    """What every accepted and well named submission says: ratings and their sum for each film.

    A submission without rows has one row without a film, as it still replaces its
    file's partition.
    """
    accepted = decide(log, cells).where("accepted and valid_name").select("submission_id", "file_name", "submitted_at")
    accepted = stored(accepted, "accepted-submissions")
    rows = cells_of(cells, accepted).dropDuplicates(["submission_id", "row_index"])
    films = rows.groupBy("submission_id", *FILM).agg(F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("long")).alias("total"))
    return accepted.join(films, "submission_id", "left").fillna(0, ["n_ratings", "total"])


def standing(files: DataFrame) -> DataFrame:
    """Rows of ``file_ratings`` whose submission is the last of its file."""
    last = files.groupBy("file_name").agg(F.max(_order()).alias("_last")).withColumnRenamed("file_name", "_file")
    return lookup_join(files, last, "file_name", "_file", "inner", measure=False).where(_order() == F.col("_last")).drop("_file", "_last")


def summed(files: DataFrame, sign: int = 1) -> DataFrame:
    """Files, ratings and their sum for each film, to be added or taken back."""
    counts = files.where("n_ratings > 0").groupBy(*FILM).agg(F.count(F.lit(1)).alias("n_files"), F.sum("n_ratings").alias("n_ratings"), F.sum("total").alias("total"))
    return counts.select(*FILM, *[(F.col(c) * sign).alias(c) for c in ("n_files", "n_ratings", "total")])


def _added(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*FILM).agg(*[F.sum(c).alias(c) for c in ("n_files", "n_ratings", "total")])


def _with_means(ratings: DataFrame) -> DataFrame:
    return ratings.select(*FILM, "n_files", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("mean_rating"))


def apply_ratings(at: snapshots.Snapshot, log: DataFrame, cells: DataFrame) -> snapshots.Snapshot:
    """Apply submissions to the ratings; those applied before change nothing."""
    fresh = stored(submitted_ratings(log, cells), "submitted-ratings")
    keep_one = lambda rows: rows.dropDuplicates(["submission_id", *FILM])
    files, touched = snapshots.merge(at, FILE_RATINGS, fresh, ["file_name"], keep_one)
    written = replace(at, tables=at.tables | {FILE_RATINGS: files})
    changes = summed(standing(written.table(FILE_RATINGS, touched)))
    if FILE_RATINGS in at.tables:
        # With new buckets all files count as changed, so all of the old ones are taken back.
        same = at.tables[FILE_RATINGS].buckets == files.buckets
        changes = changes.union(summed(standing(at.table(FILE_RATINGS, touched if same else None)), -1))
    changes = stored(_added(changes).where("n_files != 0 or n_ratings != 0 or total != 0"), "changed-ratings")
    films, _ = snapshots.merge(at, FILM_RATINGS, changes, FILM, lambda rows: _added(rows).where("n_ratings > 0"))
    applied, _ = snapshots.merge(at, APPLIED, log.select("submission_id"), ["submission_id"], DataFrame.distinct)
    return snapshots.publish(at, {FILE_RATINGS: files, FILM_RATINGS: films, APPLIED: applied})


def ratings_after(at: snapshots.Snapshot, submission_id: int) -> DataFrame:
    """The ratings as they were once the submission, and all before it, had been applied.

    Counted from ``file_ratings``; submissions count in the order in which they were made.
    """
    files = at.table(FILE_RATINGS)
    last = files.where(F.col("submission_id") == submission_id).agg(F.max("submitted_at").alias("at")).first()["at"]
    if last is None:
        raise ValueError(f"submission {submission_id} was not accepted")
    same_time = (F.col("submitted_at") == F.lit(last)) & (F.col("submission_id") <= submission_id)
    return _with_means(summed(standing(files.where((F.col("submitted_at") < F.lit(last)) | same_time))))


def film_ratings_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Apply the submissions that are new to the ratings table at ``root``, and return it.

    One row per film and lead actor, as exact text: how many loaded files rate it, how
    many ratings there are, and their mean.
    """
    root = root or job_root(spark, "film_ratings_refresh")
    log, cells = submissions(spark, source_dir)
    at = snapshots.latest(spark, root)
    if APPLIED in at.tables:
        log = log.join(at.table(APPLIED), "submission_id", "left_anti")
        cells = cells_of(cells, log)
    if FILM_RATINGS not in at.tables or not log.isEmpty():
        at = apply_ratings(at, log, cells)
    return _with_means(at.table(FILM_RATINGS))
