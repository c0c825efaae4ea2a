"""People and planets: ingest, cleaning, homeworld enrichment and profiles.

Every job takes a Spark session and the folder holding the landed tables
(``api_pages``, ``person_records``, ``planet_records`` as Parquet).  Jobs
that store stages take a storage ``root``; by default each run gets a new
root under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.functions.parsing import (
    parse_grouped_double,
    parse_int,
    parse_suffixed_int,
)
from tidytables.functions.text import PLACEHOLDERS, is_placeholder_like
from tidytables.operators import cleaning
from tidytables.operators.joins import lookup_join
from tidytables.operators.medians import exact_medians
from tidytables.operators.versions import (
    changes,
    current_intervals,
    late_versions,
    latest_person_versions,
    latest_planet_versions,
)
from tidytables.session import job_root, landed, stored
from tidytables.sources import api
from tidytables.sources.storage import read_table, table_exists, write_table

HOMEWORLD_COLUMNS = ["name", "homeworld", "mass", "homeworld_name", "url"]

# The stages of the homeworlds build, in dependency order.
BUILD_STAGES = ("raw_people", "raw_planets", "clean_people", "clean_planets", "homeworlds")


# --- column-level jobs -------------------------------------------------------


def null_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person records with exact placeholders nulled in every text column but the lists."""
    return cleaning.null_sentinels(landed(spark, source_dir, "person_records"))


def _distinct_parse(spark, source_dir, column, parser, out, on_error):
    values = landed(spark, source_dir, "person_records").select(column).distinct()
    p = parser(F.col(column), on_error)
    return values.select(column, p.value.alias(out), p.ok.alias("ok"))


def parse_height(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Each distinct height text with its 32-bit integer and whether it parsed."""
    return _distinct_parse(spark, source_dir, "height", parse_int, "height_int", on_error)


def parse_mass(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Each distinct mass text with its double (commas removed) and whether it parsed."""
    return _distinct_parse(
        spark,
        source_dir,
        "mass",
        lambda c, e: parse_grouped_double(c, ",", e),
        "mass_double",
        on_error,
    )


def parse_birth_year(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Each distinct birth-year text with its truncated year (marker BBY removed)."""
    return _distinct_parse(
        spark,
        source_dir,
        "birth_year",
        lambda c, e: parse_suffixed_int(c, "BBY", e),
        "year",
        on_error,
    )


# --- table-level cleaning and enrichment ----------------------------------------


def clean_people(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Cleaned person records: placeholders nulled, typed height, mass and birth year."""
    return cleaning.clean_people(landed(spark, source_dir, "person_records"), on_error)


def clean_planets(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """Planet records with an integer rotation period and nothing else changed."""
    return cleaning.clean_planets(landed(spark, source_dir, "planet_records"), on_error)


def join_homeworlds(people: DataFrame, planets: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """People left-joined to the planet whose ``url`` equals their ``homeworld``.

    Output columns ``name, homeworld, mass, homeworld_name, url`` (after any
    ``keep`` columns of the people side).  A person without a match keeps one
    row with null planet columns; a planet URL present twice gives two rows.
    """
    keep = keep or []
    left = people.select(*keep, "name", "homeworld", "mass")
    right = planets.select(F.col("name").alias("homeworld_name"), "url")
    joined = lookup_join(left, right, "homeworld", "url", "left")
    return joined.select(*keep, *HOMEWORLD_COLUMNS)


def homeworlds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cleaned person with the cleaned planet of their homeworld, unmatched kept."""
    people = cleaning.clean_people(landed(spark, source_dir, "person_records"), "null")
    planets = cleaning.clean_planets(landed(spark, source_dir, "planet_records"), "null")
    return join_homeworlds(people, planets)


def current_people(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per person URL: the version with the greatest ``edited``."""
    return latest_person_versions(landed(spark, source_dir, "person_records"))


def planets_current_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per planet URL: the version with the greatest ``edited``."""
    return latest_planet_versions(landed(spark, source_dir, "planet_records"))


def current_homeworlds(people: DataFrame, planets: DataFrame) -> DataFrame:
    """Current people, cleaned, joined to current cleaned planets: one row per person.

    Only the columns the result needs enter the version aggregation, so the
    shuffle carries a handful of columns instead of whole records.
    """
    people = people.select("url", "edited", "name", "homeworld", "mass")
    planets = planets.select("url", "edited", "name")
    clean = cleaning.clean_people(latest_person_versions(people), "null")
    planets = latest_planet_versions(planets)
    return join_homeworlds(clean.withColumn("person_url", F.col("url")), planets, ["person_url"])


def homeworlds_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current person joined to the current version of their homeworld planet."""
    return current_homeworlds(
        landed(spark, source_dir, "person_records"), landed(spark, source_dir, "planet_records")
    )


# --- diagnostics -----------------------------------------------------------------


def unmatched_homeworlds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-null cleaned homeworld values that match no planet URL, with their row counts.

    Rows are counted per homeworld first (a partial aggregate, so the hot
    homeworld costs one row per map task), then the few distinct values are
    anti-joined to the planet URLs.
    """
    people = cleaning.null_sentinels(landed(spark, source_dir, "person_records"))
    counts = (
        people.where(F.col("homeworld").isNotNull())
        .groupBy("homeworld")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    urls = landed(spark, source_dir, "planet_records").select("url").distinct()
    return lookup_join(counts, urls, "homeworld", "url", "left_anti").select("homeworld", "n_rows")


def homeworld_resident_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links that only the person (by homeworld) or only the planet (by residents) states.

    ``problem`` says why: ``unknown_planet`` or ``not_in_residents`` for a
    person's link, ``unknown_person`` or ``other_homeworld`` for a planet's.
    """
    people = cleaning.null_sentinels(current_people(spark, source_dir).select("url", "homeworld"), skip=["url"])
    planets = planets_current_version(spark, source_dir).select("url", "residents")
    side = lambda person, planet: (F.lit(person).alias("by_person"), F.lit(planet).alias("by_planet"))
    named = people.where("homeworld is not null").select(F.col("url").alias("person_url"), F.col("homeworld").alias("planet_url"), *side(True, False))
    listed = planets.select(F.explode("residents").alias("person_url"), F.col("url").alias("planet_url"), *side(False, True)).where("person_url is not null")
    # One aggregate compares both sides, so a planet with very many people stays spread out.
    links = named.union(listed).groupBy("person_url", "planet_url").agg(F.max("by_person").alias("by_person"), F.max("by_planet").alias("by_planet"))
    one_sided = links.where("by_person != by_planet")
    by_person = lookup_join(one_sided.where("by_person"), planets.select(F.col("url").alias("known")), "planet_url", "known", "left")
    by_planet = one_sided.where("by_planet").join(people.select(F.col("url").alias("known")), F.col("person_url") == F.col("known"), "left")

    def problem(links: DataFrame, unknown: str, known: str) -> DataFrame:
        return links.select("person_url", "planet_url", F.when(F.col("known").isNull(), unknown).otherwise(known).alias("problem"))

    return problem(by_person, "unknown_planet", "not_in_residents").union(problem(by_planet, "unknown_person", "other_homeworld"))


def duplicate_planet_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Planet URLs found in two or more planet rows, with rows and distinct versions."""
    return (
        landed(spark, source_dir, "planet_records")
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.col("edited")).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )


def homeworld_people_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current people per planet URL, zero for planets nobody lives on.

    The homeworld key is heavily skewed; counting is a partial aggregate, so
    each map task sends one row per homeworld, and only the per-homeworld
    counts meet the planet URLs.
    """
    people = cleaning.null_sentinels(
        latest_person_versions(landed(spark, source_dir, "person_records").select("url", "edited", "homeworld"))
    )
    counts = (
        people.where(F.col("homeworld").isNotNull())
        .groupBy("homeworld")
        .agg(F.count(F.lit(1)).alias("n_people"))
    )
    urls = landed(spark, source_dir, "planet_records").select("url").distinct()
    # The counts are an aggregate over all people: not probed, sized at run time.
    joined = lookup_join(urls, counts, "url", "homeworld", "left", measure=False)
    return joined.select("url", F.coalesce(F.col("n_people"), F.lit(0)).cast("bigint").alias("n_people"))


def homeworld_mass_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How heavy the current people of each planet are: mean, exact median and greatest mass.

    Planets without people are left out; the three figures are null where nobody's mass
    is known.  People are first counted per planet and mass, and all figures come from
    those counts, so a planet with very many people costs no more than its distinct masses.
    """
    people = homeworlds_current(spark, source_dir).where("url is not null")
    weights = people.groupBy("url", "homeworld_name", "mass").agg(F.count(F.lit(1)).alias("n"))
    weights = stored(weights, "people-by-mass")
    weighed = F.sum(F.when(F.col("mass").isNotNull(), F.col("n")))
    report = weights.groupBy("url", "homeworld_name").agg(
        F.sum("n").alias("n_people"),
        F.coalesce(weighed, F.lit(0)).alias("n_weighed"),
        (F.sum(F.col("mass") * F.col("n")) / weighed).alias("mean_mass"),
        F.max("mass").alias("max_mass"),
    )
    return report.join(exact_medians(weights, "url", "mass", "n"), "url", "left").select(
        "url", "homeworld_name", "n_people", "n_weighed", "mean_mass", F.col("median").alias("median_mass"), "max_mass"
    )


def planet_facts(spark: SparkSession, source_dir: str, on_error: str = "null") -> DataFrame:
    """One current row per planet, placeholders nulled and all plain numbers typed."""
    return cleaning.planet_facts(planets_current_version(spark, source_dir), on_error)


def late_person_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Person versions that landed after a newer version of the same person."""
    return late_versions(landed(spark, source_dir, "person_records"), "url", "edited", "landed_at")


def people_current_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every person with the interval during which it was the current one.

    Shows what a reader saw at any moment, late rows included.
    """
    people = landed(spark, source_dir, "person_records")
    first = ["url", "edited", "batch_id", "landed_at"]
    people = people.select(*first, *[c for c in people.columns if c not in first])
    return current_intervals(people, "url", "edited", "landed_at")


def people_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """What changed in each person from one version to the next, one row per value."""
    people = landed(spark, source_dir, "person_records")
    return changes(people, "url", "edited", skip=["batch_id", "landed_at"]).select(
        "url", "edited", "previous_edited", "column_name", "old_value", "new_value"
    )


def sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder-like values per text column of person records, exact ones marked.

    One row per column and placeholder-like value (trimmed, lower-cased
    ``unknown``, ``none``, ``null``, ``na``, ``n/a`` or empty) with its row
    count, plus one row per column holding nulls.  All columns are unpivoted
    in one pass and filtered before the (partial) aggregation.
    """
    df = landed(spark, source_dir, "person_records")
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
    # Keep only the wanted cells of each row before exploding, so the
    # unpivot never materialises a row per cell.
    wanted = df.select(
        F.explode(F.filter(cells, lambda e: e["value"].isNull() | is_placeholder_like(e["value"]))).alias("cell")
    ).select("cell.column_name", "cell.value")
    return wanted.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("exact", F.coalesce(F.col("value").isin(*PLACEHOLDERS), F.lit(False)))


def approx_distinct_profile(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values of every text column, by HyperLogLog++.

    The text columns are unpivoted into ``(column_name, value)`` cells and
    one sketch is kept per column: each task builds partial sketches, and
    only those (a few kilobytes each) are shuffled and merged.  ``rsd`` is
    the relative standard deviation of the estimate.
    """
    df = landed(spark, source_dir, "person_records")
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in text_cols])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    return cells.groupBy("column_name").agg(
        F.approx_count_distinct(F.col("value"), rsd).cast("double").alias("approx_distinct")
    )


def clean_people_quarantine(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Person values the cleaning cannot parse, one row per version and column.

    Stores the quarantine table and the cleaned people (bad values as null)
    under ``root``, and returns the stored quarantine.
    """
    root = root or job_root(spark, "clean_people_quarantine")
    people = landed(spark, source_dir, "person_records")
    nulled = cleaning.null_sentinels(people)
    bad = cleaning.unparsable_values(
        nulled, cleaning.person_parsers("null"), ["url", "edited"]
    ).distinct()
    write_table(bad, root, "people_quarantine")
    write_table(cleaning.clean_people(people, "null"), root, "clean_people")
    return read_table(spark, root, "people_quarantine")


def stage_table_roundtrip(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    key: tuple[str, ...] = ("stages", "person_records"),
) -> DataFrame:
    """Store person records under ``key`` twice (the second write replaces the first) and read them back."""
    root = root or job_root(spark, "stage_table_roundtrip")
    people = landed(spark, source_dir, "person_records")
    write_table(people, root, key)
    write_table(people, root, key)
    return read_table(spark, root, key)


# --- ingest and the staged build ------------------------------------------------------


def _unpack(responses: DataFrame, endpoint: str, quarantine_unusable: bool) -> DataFrame:
    if not quarantine_unusable:
        return api.strict_records(responses, endpoint).drop("fetch_id")
    variants = api.record_variants(responses.where(F.col("endpoint") == endpoint))
    return api.records(variants, api.RECORD_SCHEMAS[endpoint], keep=())


def infer_raw_records(spark: SparkSession, source_dir: str, endpoint: str = "planets") -> DataFrame:
    """A raw table from the records of usable responses, columns and types inferred."""
    responses = landed(spark, source_dir, "api_pages").where(F.col("endpoint") == endpoint)
    return api.infer_records(api.record_variants(responses))


def _raw_stage(responses: DataFrame, endpoint: str, quarantine_unusable: bool) -> DataFrame:
    """Raw records of one endpoint, columns and types inferred from all usable records.

    Unusable responses fail the job unless ``quarantine_unusable``; if no
    record exists to infer from, the endpoint's known record schema is used.
    """
    if quarantine_unusable:
        variants = api.record_variants(responses.where(F.col("endpoint") == endpoint))
        schema = api.infer_schema(variants)
        if schema.fields:
            return api.records(variants, schema, keep=())
    return _unpack(responses, endpoint, quarantine_unusable)


def planets_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_error: str = "null",
    quarantine_unusable: bool = True,
) -> DataFrame:
    """Land planet responses as ``raw_planets``, then store ``clean_planets``.

    Unusable responses go to ``api_quarantine`` (or fail the job when
    ``quarantine_unusable`` is false).  The raw table is read back from
    storage before cleaning.  With ``on_error="raise"`` a rotation period
    that does not parse fails the clean write, and the previous
    ``clean_planets`` stays in place.
    """
    root = root or job_root(spark, "planets_ingest")
    responses = landed(spark, source_dir, "api_pages").where(F.col("endpoint") == "planets")
    if quarantine_unusable:
        responses = api.stored_responses(responses)
        write_table(api.quarantine(responses), root, "api_quarantine")
    write_table(_raw_stage(responses, "planets", quarantine_unusable), root, "raw_planets")
    raw = read_table(spark, root, "raw_planets")
    write_table(cleaning.clean_planets(raw, on_error), root, "clean_planets")
    return read_table(spark, root, "clean_planets")


def people_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_error: str = "null",
    quarantine_unusable: bool = True,
) -> DataFrame:
    """Land people responses as ``raw_people``, then store ``clean_people``."""
    root = root or job_root(spark, "people_ingest")
    responses = landed(spark, source_dir, "api_pages").where(F.col("endpoint") == "people")
    if quarantine_unusable:
        responses = api.stored_responses(responses)
        write_table(api.quarantine(responses), root, "api_quarantine")
    write_table(_raw_stage(responses, "people", quarantine_unusable), root, "raw_people")
    raw = read_table(spark, root, "raw_people")
    write_table(cleaning.clean_people(raw, on_error), root, "clean_people")
    return read_table(spark, root, "clean_people")


def _build_stage(spark, name, root, responses, on_error, quarantine_unusable):
    if name == "raw_people":
        return _raw_stage(responses, "people", quarantine_unusable)
    if name == "raw_planets":
        return _raw_stage(responses, "planets", quarantine_unusable)
    if name == "clean_people":
        return cleaning.clean_people(read_table(spark, root, "raw_people"), on_error)
    if name == "clean_planets":
        return cleaning.clean_planets(read_table(spark, root, "raw_planets"), on_error)
    return join_homeworlds(
        read_table(spark, root, "clean_people"), read_table(spark, root, "clean_planets")
    )


def homeworlds_build(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_error: str = "null",
    quarantine_unusable: bool = True,
    resume: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Build and store all five stages; return the stored ``homeworlds`` table.

    Stages: ``raw_people``, ``raw_planets``, ``clean_people``,
    ``clean_planets`` and ``homeworlds``.  Each stage is written through a
    staging folder and every later stage reads it back from storage, so a
    failed write never leaves a half-written stage.  With ``resume`` a stage
    already stored completely is reused; ``stop_after`` ends the run after
    the named stage (for partial runs).
    """
    root = root or job_root(spark, "homeworlds_build")
    responses = landed(spark, source_dir, "api_pages")
    from_responses = ("api_quarantine", "raw_people", "raw_planets")
    if quarantine_unusable and not (resume and all(table_exists(spark, root, name) for name in from_responses)):
        responses = api.stored_responses(responses)
    if quarantine_unusable and not (resume and table_exists(spark, root, "api_quarantine")):
        write_table(api.quarantine(responses), root, "api_quarantine")
    for name in BUILD_STAGES:
        if not (resume and table_exists(spark, root, name)):
            write_table(_build_stage(spark, name, root, responses, on_error, quarantine_unusable), root, name)
        if name == stop_after:
            return read_table(spark, root, name)
    return read_table(spark, root, "homeworlds")


def homeworlds_resume(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    on_error: str = "null",
) -> DataFrame:
    """Finish a stopped homeworlds build, recomputing only stages not stored completely.

    A stage counts as stored when its folder holds the commit marker written
    at the end of a successful write; staging folders of an interrupted
    write are never read.  Rerunning after success changes nothing.
    """
    root = root or job_root(spark, "homeworlds_build")
    return homeworlds_build(spark, source_dir, root, on_error, True, resume=True)


def unpack_api_responses(spark: SparkSession, source_dir: str, endpoint: str = "people") -> DataFrame:
    """Records of one endpoint with their ``fetch_id``; fails on any unusable response."""
    return api.strict_records(landed(spark, source_dir, "api_pages"), endpoint)


def quarantine_api_responses(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Every response that cannot be unpacked, with its reason, stored as a table.

    The usable responses of both endpoints are unpacked and stored beside it
    as ``raw_people`` and ``raw_planets``.
    """
    root = root or job_root(spark, "quarantine_api_responses")
    responses = api.stored_responses(landed(spark, source_dir, "api_pages"))
    write_table(api.quarantine(responses), root, "api_quarantine")
    for endpoint, key in (("people", "raw_people"), ("planets", "raw_planets")):
        variants = api.record_variants(responses.where(F.col("endpoint") == endpoint))
        write_table(api.records(variants, api.RECORD_SCHEMAS[endpoint]), root, key)
    return read_table(spark, root, "api_quarantine")
