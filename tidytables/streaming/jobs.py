"""Streaming versions of the ingest, upsert, enrichment and gate jobs.

Each job reads a landed table as a file stream (new Parquet files are new
input), keeps its progress in a checkpoint under its storage root, and
writes its results so that a restarted query produces every output exactly
once: either through Spark's file sink (whose commit log makes appends
exactly-once) or through ``foreachBatch`` writes that are idempotent per
micro-batch (a replayed batch rewrites the same folder or merges to the same
state).  ``trigger`` defaults to ``availableNow``: process what has landed,
then stop; pass ``{"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytables.operators import cleaning
from tidytables.operators.joins import lookup_join
from tidytables.plans.incremental import PEOPLE, merge_people, people_after
from tidytables.plans.people import HOMEWORLD_COLUMNS, join_homeworlds
from tidytables.plans.submissions import apply_submissions
from tidytables.session import job_root, landed
from tidytables.sources import api, files, snapshots
from tidytables.sources.storage import is_directory, path_exists


def read_stream(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The landed table ``<source_dir>/<name>.parquet`` (a file or a folder of files) as a stream."""
    path = os.path.join(source_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return reader.parquet(path)
    # A single landed file: watch its folder, for files of that name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)


def _run(writer, root: str, name: str, trigger: dict | None):
    q = writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(
        **(trigger or {"availableNow": True})
    ).start()
    if not (trigger and "processingTime" in trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


def _epoch_path(root: str, table: str, epoch: int) -> str:
    return f"{root}/{table}/epoch={epoch}"


def api_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Append records of landed responses to ``raw_people`` and ``raw_planets``, as a stream.

    Unusable responses go to ``api_quarantine`` with their reason.  Each
    micro-batch writes its own ``epoch=<id>`` folder of every table with
    overwrite, so a batch replayed after a failure replaces its own output
    and every response counts once.  Returns the raw people table.
    """
    root = root or job_root(spark, "api_stream_ingest")
    stream = read_stream(spark, source_dir, "api_pages", max_files)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        parsed = api.parsed_responses(batch).persist()
        try:
            parsed.where(F.col("reason").isNotNull()).select(
                "fetch_id", "endpoint", "status", "reason"
            ).write.mode("overwrite").parquet(_epoch_path(root, "api_quarantine", epoch))
            for endpoint, table in (("people", "raw_people"), ("planets", "raw_planets")):
                variants = parsed.where(
                    F.col("reason").isNull() & (F.col("endpoint") == endpoint)
                ).select("fetch_id", F.explode(F.col("_results")).alias("_rec"))
                api.records(variants, api.RECORD_SCHEMAS[endpoint]).write.mode("overwrite").parquet(
                    _epoch_path(root, table, epoch)
                )
        finally:
            parsed.unpersist()

    _run(stream.writeStream.foreachBatch(per_batch), root, "api_stream_ingest", trigger)
    columns = ["fetch_id"] + api.PEOPLE_RECORD_SCHEMA.fieldNames()
    path = f"{root}/raw_people"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "fetch_id bigint").select(
            "fetch_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in api.PEOPLE_RECORD_SCHEMA.fields]
        )
    return spark.read.parquet(path).select(*columns)


def people_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep the current people (latest ``edited`` per URL) up to date from a stream of person rows.

    Every micro-batch is merged into the published table at once, so a query that keeps
    running shows new versions as they arrive (``incremental.people_after`` reads
    them).  Merging is idempotent: a micro-batch that is replayed after a failure changes
    nothing, late rows never win, and no streaming state is kept.
    """
    root = root or job_root(spark, "people_stream_upsert")
    stream = read_stream(spark, source_dir, "person_records", max_files)
    stream = stream.select("url", *[c for c in stream.columns if c != "url"])

    def per_batch(batch: DataFrame, epoch: int) -> None:
        merge_people(snapshots.latest(batch.sparkSession, root), batch)

    _run(stream.writeStream.foreachBatch(per_batch), root, "people_stream_upsert", trigger)
    if PEOPLE not in snapshots.latest(spark, root).tables:
        return spark.createDataFrame([], stream.schema)
    return people_after(spark, root)


def homeworlds_stream(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Clean person rows as they arrive and join them to the static cleaned planets; append.

    A stream-static left join: the planet table is read once per
    micro-batch and broadcast when its measured size allows.  The Parquet
    file sink commits each batch in its log, so output is exactly-once.
    """
    root = root or job_root(spark, "homeworlds_stream")
    stream = read_stream(spark, source_dir, "person_records", max_files)
    planets = cleaning.clean_planets(landed(spark, source_dir, "planet_records"), "null")
    joined = join_homeworlds(cleaning.clean_people(stream, "null"), planets)
    sink = f"{root}/homeworlds"
    _run(joined.writeStream.format("parquet").option("path", sink).outputMode("append"), root, "homeworlds_stream", trigger)
    return spark.read.schema(joined.schema).parquet(sink).select(*HOMEWORLD_COLUMNS)


def submission_stream_gate(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    trigger: dict | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """The film submission gate over a stream of logged submissions.

    Each micro-batch applies its submissions with the batch gate's rules;
    the stored gate state remembers which submission fills each name, so a
    submission arriving after a newer accepted one of the same name never
    replaces it, and a replayed batch changes nothing.
    """
    root = root or job_root(spark, "submission_stream_gate")
    stream = read_stream(spark, source_dir, "submission_log", max_files)

    def per_batch(batch: DataFrame, epoch: int) -> None:
        # Listed anew each time: cells of a submission may land after the stream started.
        cells = landed(spark, source_dir, "submission_rows")
        log = batch.persist()
        try:
            # Both validation and loading read these cells; few ids go to all cells, not the cells to them.
            own = lookup_join(cells, log.select(F.col("submission_id").alias("_sid")), "submission_id", "_sid", "left_semi")
            apply_submissions(spark, log, own, root, "replace", tag=f"epoch-{epoch}")
        finally:
            log.unpersist()

    _run(stream.writeStream.foreachBatch(per_batch), root, "submission_stream_gate", trigger)
    return files.read_films(spark, f"{root}/films")
