"""Crawl runs of a paged API: which response counts for each page, and whether runs finished.

A crawl run fetches pages 1, 2, ... of one endpoint; a page can be fetched
again after an error.  The response that counts for a page is the latest
one (by ``fetched_at``, ties by the higher ``fetch_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytables.operators.joins import lookup_join
from tidytables.session import checkpoint_dir, job_root, landed, stored
from tidytables.sources import api, snapshots

# A next link that names its target page: ends in "?page=<N>".
NEXT_PAGE_PATTERN = r"\?page=([0-9]+)\z"

# Where the catalog API answers; a page is requested as <CATALOG_URL><endpoint>/?page=<N>.
CATALOG_URL = "https://archive.example/api/"


def latest_page_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (run, page): the response that counts after retries, whether it is usable, and the fetch count.

    One aggregation of ``max(struct(fetched_at, fetch_id, ...))`` per page,
    combined on the map side before the shuffle.
    """
    flagged = api.usable_flag(landed(spark, source_dir, "api_pages"))
    best = flagged.groupBy("run_id", "page").agg(
        F.max(F.struct("fetched_at", "fetch_id", "status", "endpoint", "usable")).alias("b"),
        F.count(F.lit(1)).alias("n_fetches"),
    )
    return best.select(
        "run_id",
        "page",
        "b.endpoint",
        "b.fetch_id",
        "b.status",
        "b.fetched_at",
        "b.usable",
        "n_fetches",
    )


def usable_pages(responses: DataFrame) -> DataFrame:
    """Per (run, page): the latest usable response, with its next page, record count and declared count."""
    p = api.parsed_responses(responses).where(F.col("reason").isNull())
    p = p.select(
        "run_id",
        "page",
        "fetched_at",
        "fetch_id",
        F.try_variant_get(F.col("_v"), "$.next", "string").alias("next"),
        F.size(F.col("_results")).cast("bigint").alias("n_records"),
        F.try_variant_get(F.col("_v"), "$.count", "bigint").alias("declared_count"),
    )
    best = p.groupBy("run_id", "page").agg(
        F.max(F.struct("fetched_at", "fetch_id", "next", "n_records", "declared_count")).alias("b")
    )
    target = F.regexp_extract(F.col("b.next"), NEXT_PAGE_PATTERN, 1)
    return best.select(
        "run_id",
        "page",
        F.col("b.next").alias("next"),
        F.when(target != "", target.try_cast("int")).alias("next_page"),
        "b.n_records",
        "b.declared_count",
        "b.fetch_id",
    )


def reachable_pages(nodes: DataFrame, start_page: int = 1) -> DataFrame:
    """Pages reached by following next links from ``start_page`` of every run.

    Every page has at most one successor, so the walk from the first page is
    a path that ends at a page without a usable successor or runs into a
    cycle; either way the pages it visits are exactly the pages reachable
    from the first one.  They are found by pointer doubling: ``jump`` holds
    the page ``2^k`` steps ahead of every page, and each round adds the pages
    ``2^k`` steps beyond those found so far, then squares the jump.  The
    number of rounds grows with the logarithm of the longest run, and each
    round is a pair of joins over the pages, with lineage cut by a
    checkpoint, so no run is ever gathered into one task.
    """
    checkpoint_dir(nodes.sparkSession)
    keys = nodes.select("run_id", "page")
    # Resolve successors to pages that exist; others end the walk.
    jump = (
        nodes.select("run_id", "page", "next_page")
        .join(
            keys.select("run_id", F.col("page").alias("next_page"), F.lit(True).alias("_exists")),
            ["run_id", "next_page"],
            "left",
        )
        .select("run_id", "page", F.when(F.col("_exists"), F.col("next_page")).alias("ahead"))
        .where(F.col("ahead").isNotNull())
    ).checkpoint()
    reached = keys.where(F.col("page") == start_page).checkpoint()
    size = reached.count()
    while True:
        stepped = reached.join(jump, ["run_id", "page"], "inner").select(
            "run_id", F.col("ahead").alias("page")
        )
        grown = reached.unionByName(stepped).distinct().checkpoint()
        new_size = grown.count()
        if new_size == size:
            return grown
        reached, size = grown, new_size
        j2 = jump.select("run_id", F.col("page").alias("ahead"), F.col("ahead").alias("ahead2"))
        jump = (
            jump.join(j2, ["run_id", "ahead"], "inner")
            .select("run_id", "page", F.col("ahead2").alias("ahead"))
            .checkpoint()
        )


def crawl_runs(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of ``page_chain_completeness`` on every run, and the pages visited in it."""
    nodes = usable_pages(responses).checkpoint()
    visited = reachable_pages(nodes).join(nodes, ["run_id", "page"], "inner")
    per_run = visited.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_visited"),
        F.sum("n_records").alias("records"),
        F.max(F.col("next").isNull()).alias("complete"),
    )
    first = nodes.where(F.col("page") == 1).select("run_id", "declared_count")
    runs = responses.groupBy("run_id").agg(F.min("endpoint").alias("endpoint"))
    report = (
        runs.join(per_run, "run_id", "left")
        .join(first, "run_id", "left")
        .select(
            "run_id",
            "endpoint",
            F.coalesce(F.col("pages_visited"), F.lit(0)).cast("bigint").alias("pages_visited"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
            F.coalesce(F.col("complete"), F.lit(False)).alias("complete"),
            "declared_count",
        )
    )
    return report, visited


def page_chain_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per crawl run: pages visited from page 1 along next links, their records, and completeness.

    ``complete`` is true when the last visited page has no next link;
    ``declared_count`` is the count the first page announces.
    """
    return crawl_runs(landed(spark, source_dir, "api_pages"))[0]


def publish_catalog(at: snapshots.Snapshot, responses: DataFrame) -> snapshots.Snapshot:
    """Publish the records of each endpoint's latest complete run, all endpoints at once.

    The latest run is the one with the latest response, ties by the higher id.  An
    endpoint whose latest complete run is published already, or that has none, stays as
    it is.
    """
    report, visited = crawl_runs(responses)
    ends = responses.groupBy("run_id").agg(F.max("fetched_at").alias("ended"))
    newest = report.where("complete").join(ends, "run_id").groupBy("endpoint").agg(F.max(F.struct("ended", "run_id")).alias("b"))
    # One row for each endpoint that has a record schema.
    runs = {r["endpoint"]: r["run_id"] for r in newest.where(F.col("endpoint").isin(*api.RECORD_SCHEMAS)).select("endpoint", "b.run_id").collect()}
    published = at.notes.get("runs", {})
    written = {}
    for endpoint, run in runs.items():
        if published.get(endpoint) == run:
            continue
        pages = visited.where(F.col("run_id") == run).select("fetch_id")
        kept = responses.where((F.col("run_id") == run) & (F.col("endpoint") == endpoint)).join(pages, "fetch_id", "left_semi")
        records = api.records(api.record_variants(kept, ["run_id"]), api.RECORD_SCHEMAS[endpoint], ["run_id"])
        written[endpoint] = snapshots.write(at, endpoint, records)
    return snapshots.publish(at, written, runs=published | runs) if written else at


def catalog_snapshot_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish the latest complete crawl of each endpoint; return what people and planets share.

    The tables ``people`` and ``planets`` at ``root`` have all fields of their records.
    They change together: a reader never meets half of a crawl, nor one new table beside
    an old one.
    """
    root = root or job_root(spark, "catalog_snapshot_publish")
    at = publish_catalog(snapshots.latest(spark, root), landed(spark, source_dir, "api_pages"))
    shared = ["url", "name", "films", "created", "edited"]
    schema = "endpoint string, run_id bigint, url string, name string, films array<string>, created string, edited string"
    found = spark.createDataFrame([], schema)
    for endpoint in sorted(at.tables):
        found = found.union(at.table(endpoint).select(F.lit(endpoint), "run_id", *shared))
    return found


def crawl_refetch_plan(spark: SparkSession, source_dir: str, base_url: str = CATALOG_URL) -> DataFrame:
    """The pages still to be requested in each crawl run, so that it need not start anew.

    A run should have its first page, every page it asked for and every page that a
    usable response links to; those without a usable response are listed, with the
    number of attempts so far and the status of the last one.

    Each response states up to three pages (the first, its own, the next one), which one
    aggregate per page brings together.
    """
    responses = api.usable_flag(landed(spark, source_dir, "api_pages"))
    target = F.regexp_extract(F.try_variant_get("_v", "$.next", "string"), NEXT_PAGE_PATTERN, 1)
    linked = F.when(F.col("usable"), target.try_cast("int"))
    attempt = F.struct("fetched_at", "fetch_id", "status", "usable")
    stated = lambda page, made: F.struct(page.alias("page"), made.alias("attempt"))
    none = F.lit(None).cast("struct<fetched_at: timestamp, fetch_id: bigint, status: int, usable: boolean>")
    pages = F.array(stated(F.col("page"), attempt), stated(F.lit(1), none), stated(linked, none))
    known = responses.select("run_id", "endpoint", F.inline(pages)).where("page is not null")
    per_page = known.groupBy("run_id", "endpoint", "page").agg(
        F.count("attempt").alias("n_attempts"),
        F.max("attempt").alias("last"),
        F.coalesce(F.max("attempt.usable"), F.lit(False)).alias("done"),
    )
    url = F.concat(F.lit(base_url), F.col("endpoint"), F.lit("/?page="), F.col("page").cast("string"))
    return per_page.where("not done").select(
        "run_id", "endpoint", "page", url.alias("request_url"), "n_attempts", F.col("last.status").alias("last_status")
    )


def crawl_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """The JSON types of every field in the records of each crawl run, new ones marked.

    ``absent`` counts the records without the field.  ``is_new`` marks the first run of an
    endpoint, by the time of its first response, in which a field has that type.

    The records are counted in one pass; all later steps go over those counts, a few
    rows for each run.
    """
    responses = landed(spark, source_dir, "api_pages")
    run = ["run_id", "endpoint"]
    counts = stored(api.field_types(api.record_variants(responses, run), run), "field-types")
    starts = responses.groupBy(*run).agg(F.min("fetched_at").alias("started"))
    # The counts without a field are those of whole records.
    runs = counts.where("field is null").select(*run, F.col("n_records").alias("total")).join(starts, run)
    fields = counts.where("field is not null").select(F.col("endpoint").alias("_of"), "field").distinct()
    expected = lookup_join(runs, fields, "endpoint", "_of", "inner").select(*run, "started", "field", "total")
    having = counts.where("field is not null").groupBy(*run, "field").agg(F.sum("n_records").alias("having"))
    absent = expected.join(having, [*run, "field"], "left").withColumn("n_records", F.col("total") - F.coalesce("having", F.lit(0)))
    absent = absent.where("n_records > 0").select(*run, "started", "field", F.lit("absent").alias("json_type"), "n_records")
    present = counts.where("field is not null").join(starts, run).select(absent.columns)
    found = stored(present.union(absent), "field-drift")
    kind = ["endpoint", "field", "json_type"]
    first = found.groupBy(*kind).agg(F.min(F.struct("started", "run_id")).alias("first"))
    return found.join(first, kind).select(
        *run, "field", "json_type", "n_records", (F.col("run_id") == F.col("first.run_id")).alias("is_new")
    )
