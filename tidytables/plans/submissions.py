"""Film submissions: contract checks, the write gate and the partitioned film table.

A submission is one row of ``submission_log`` (id, file name, time, header)
with its cells in ``submission_rows`` (one row per data row).  The film
contract requires ``name`` and ``lead_actor`` as text and ``rating`` as
whole numbers from 0 to 10, with no missing values; extra columns are
allowed and names are case-sensitive.

The gate validates every submission in one distributed pass, stores each
accepted table as CSV under its file name and loads it as that name's
partition of the film table.  A rejected or badly named submission writes
nothing.  Submissions apply in ``submitted_at`` order (ties by id), so the
partition of a name ends up holding the latest accepted submission, or the
first one with ``if_exists="error"``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.functions.text import is_safe_key
from tidytables.operators.contracts import (
    FILM_CONTRACT,
    WHOLE_TEXT_PATTERN,
    Contract,
    ContractViolation,
    failing_cells,
    failures_count,
    report_rows,
    submission_checks,
    validate,
)
from tidytables.operators.joins import lookup_join
from tidytables.session import job_root, landed, stored
from tidytables.sources import files
from tidytables.sources.storage import read_table, table_exists, write_table

__all__ = [
    "ContractViolation", "FILM_CONTRACT", "apply_submissions", "cells_of", "check_columns", "check_not_null",
    "check_range", "check_types", "film_partition_load", "film_submission_decisions", "film_submission_gate",
    "film_submission_gate_first_wins", "infer_submission_types", "latest_submission_per_file",
    "load_film_files_inferred", "read_film_partition", "recover_film_loads", "submission_csv_roundtrip", "submission_file_names",
    "submission_failure_cases", "submit_film_table", "submit_table", "validate_submissions", "validation_report",
]

CELL_COLUMNS = ["name", "lead_actor", "rating", "extra"]
# A decimal number as submitted text, padding not allowed: optional sign,
# digits with an optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DECISION_SCHEMA = (
    "submission_id bigint, file_name string, submitted_at timestamp, failures bigint, "
    "n_rows bigint, decision string"
)


def cells_of(cells: DataFrame, log: DataFrame) -> DataFrame:
    """The cells of the submissions in ``log``."""
    return cells.join(log.select("submission_id"), "submission_id", "left_semi")


def column_names(header: str = "header") -> Column:
    """The names of a submitted table's columns: those of its header, the unnamed row index left out."""
    return F.array_distinct(F.filter(header, lambda n: n != ""))


def table_cells(names: str) -> Column:
    """The landed cells of a row in the order of ``names``.

    A name that equals ``name``, ``lead_actor`` or ``rating``, ignoring case, has the
    cells of that column, any other name those of ``extra``.
    """
    known = lambda n: F.when(F.lower(n) == "name", F.col("name")).when(F.lower(n) == "lead_actor", F.col("lead_actor")).when(F.lower(n) == "rating", F.col("rating"))
    return F.transform(names, lambda n: F.when(F.lower(n).isin("name", "lead_actor", "rating"), known(n)).otherwise(F.col("extra")))


def submissions(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """The submission log and the submitted cells, as landed."""
    return landed(spark, source_dir, "submission_log"), landed(spark, source_dir, "submission_rows")


def film_checks(log: DataFrame, cells: DataFrame) -> DataFrame:
    """Every film-contract check of every submission: log columns plus ``report``."""
    return submission_checks(
        log.select("submission_id", "file_name", "submitted_at", "header"), cells, FILM_CONTRACT
    )


def _checks_of(spark, source_dir):
    log, cells = submissions(spark, source_dir)
    return report_rows(film_checks(log, cells))


def check_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission and declared column: 0 if the header has it, else 1.  Reads headers only."""
    absent = lambda name: F.when(F.array_contains("header", name), 0).otherwise(1).cast("bigint")
    checks = [F.struct(F.lit(n).alias("column_name"), absent(n).alias("violations")) for n in FILM_CONTRACT.names]
    return landed(spark, source_dir, "submission_log").select("submission_id", F.inline(F.array(*checks)))


def check_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission and present declared column: 1 if its cells are not of the declared type."""
    r = _checks_of(spark, source_dir)
    return r.where(F.col("check_name") == "dtype").select("submission_id", "column_name", "violations")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission and present declared column: the number of null or empty cells."""
    r = _checks_of(spark, source_dir)
    return r.where(F.col("check_name") == "not_null").select("submission_id", "column_name", "violations")


def check_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings below 0 (``ge``) and above 10 (``le``) per submission with a whole-number rating."""
    r = _checks_of(spark, source_dir)
    return r.where(F.col("check_name").isin("ge", "le")).select("submission_id", "check_name", "violations")


def validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every failed check of every submission, in one report."""
    r = _checks_of(spark, source_dir)
    return r.where(F.col("violations") > 0).select("submission_id", "column_name", "check_name", "violations")


def submission_failure_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every submitted cell that breaks the film contract, with its row and value as landed.

    A submitter can mend a rejected table from this list in one go.
    """
    return failing_cells(*submissions(spark, source_dir), FILM_CONTRACT)


def decide(log: DataFrame, cells: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Per submission: failures, data rows, accepted, and whether its file name is a safe key."""
    if checks is None:
        checks = film_checks(log.select("submission_id", "file_name", "submitted_at", "header"), cells)
    failures = failures_count(F.col("report"))
    return checks.select(
        "submission_id",
        "file_name",
        "submitted_at",
        failures.alias("failures"),
        "n_rows",
        (failures == 0).alias("accepted"),
        is_safe_key(F.col("file_name")).alias("valid_name"),
    )


def validate_submissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted or rejected, for every logged submission, with its number of failures."""
    log, cells = submissions(spark, source_dir)
    return decide(log, cells).select("submission_id", "file_name", "failures", "accepted")


# --- the gate -------------------------------------------------------------------------


def _order(df: DataFrame) -> Column:
    return F.struct(F.col("submitted_at"), F.col("submission_id"))


def film_rows(cells: DataFrame) -> DataFrame:
    """Cells of accepted submissions as rows of the film table; empty text becomes null."""
    text = lambda c: F.nullif(F.col(c), F.lit("")).alias(c)
    return cells.select(
        "row_id", text("name"), text("lead_actor"), text("rating").cast("bigint").alias("rating"), F.col("file_name").alias("submission")
    )


def stored_film_rows(spark: SparkSession, root: str, keys: list[str] | None = None) -> DataFrame:
    """Rows of the film table as the stored files (or those of ``keys``) give them."""
    read = files.read_csv_tables(spark, f"{root}/film-files", "file_name", keys)
    cell = lambda c: F.try_element_at(F.map_from_arrays("names", "cells"), F.lit(c)).alias(c)
    return film_rows(read.select("row_id", *map(cell, FILM_CONTRACT.names), "file_name"))


def apply_submissions(
    spark: SparkSession,
    log: DataFrame,
    cells: DataFrame,
    root: str,
    if_exists: str = "replace",
    tag: str | None = None,
    load_from: str | None = "cells",
) -> DataFrame:
    """Validate a set of submissions and load the accepted ones; return their decisions.

    Storage under ``root``: ``film-files/file_name=<name>/`` (the stored CSV
    of each loaded name), ``films/submission=<name>/`` (the film table),
    ``gate_state`` (which submission fills each name), ``decisions`` (one
    row per submission: loaded, superseded, rejected, refused_name or
    refused_exists) and ``validation_report`` (every failed check).
    Validation finishes, and its decisions are stored, before anything is
    loaded.  With ``if_exists="replace"`` a name takes the latest accepted
    submission unless a newer one is already loaded; with ``"error"`` a name
    already loaded refuses every later submission.  Reapplying the same
    submissions gives the same decisions and tables, so a restarted run is safe.

    The film partitions are filled from the validated cells (the same rows
    the CSV holds, typed by the contract) or, with ``load_from="csv"`` for a few
    names, by reading their stored CSV files back.  With ``load_from=None`` the files
    are stored and the film table is left alone.
    """
    if if_exists not in ("replace", "error"):
        raise ValueError("if_exists must be 'replace' or 'error'")
    checks = film_checks(log, cells).persist(StorageLevel.MEMORY_AND_DISK)
    key = ["decisions"] if tag is None else ["decisions", tag]
    report_key = ["validation_report"] if tag is None else ["validation_report", tag]
    write_table(
        report_rows(checks).where(F.col("violations") > 0).select(
            "submission_id", "column_name", "check_name", "violations"
        ),
        root,
        report_key,
    )
    decided = decide(log, cells, checks)
    state = read_table(spark, root, "gate_state") if table_exists(spark, root, "gate_state") else None
    candidates = decided.where(F.col("accepted") & F.col("valid_name"))
    pick = F.max if if_exists == "replace" else F.min
    best = candidates.groupBy("file_name").agg(pick(_order(candidates)).alias("b"))
    if state is not None:
        prev = state.select("file_name", F.struct("submitted_at", "submission_id").alias("s"))
        best = best.join(prev, "file_name", "left")
        # The submission that fills a name stays its winner when it is applied again.
        best = best.select("file_name", (F.greatest("b", "s") if if_exists == "replace" else F.coalesce("s", "b")).alias("b"))
    winners = best.select(F.col("b.submission_id").alias("winner_id"))
    labelled = decided.join(winners, decided["submission_id"] == winners["winner_id"], "left")
    decision = (
        F.when(~F.col("valid_name"), F.lit("refused_name"))
        .when(~F.col("accepted"), F.lit("rejected"))
        .when(F.col("winner_id").isNotNull(), F.lit("loaded"))
        .when(F.lit(if_exists == "error"), F.lit("refused_exists"))
        .otherwise(F.lit("superseded"))
    )
    out = labelled.select(
        decided["submission_id"],
        decided["file_name"],
        "submitted_at",
        "failures",
        "n_rows",
        decision.alias("decision"),
    )
    write_table(out, root, key)
    checks.unpersist()
    decisions = read_table(spark, root, key)
    loaded = decisions.where(F.col("decision") == "loaded").select("submission_id", "file_name", "submitted_at")
    if loaded.isEmpty():
        # Nothing accepted to load: the CSV store, the film table and the
        # gate state stay exactly as they are.
        return decisions
    tables = loaded.join(log.select("submission_id", column_names().alias("names")), "submission_id")
    # Only rows of loaded tables are compared with each other to leave out copies.
    winner_cells = lookup_join(
        cells,
        tables.select(F.col("submission_id").alias("_sid"), "file_name", "names"),
        "submission_id",
        "_sid",
        "inner",
    ).dropDuplicates(["submission_id", "row_index"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        files.write_csv_tables(
            winner_cells.select("file_name", "row_index", table_cells("names").alias("cells")),
            tables.select("file_name", "names"),
            f"{root}/film-files",
        )
        if load_from == "csv":
            keys = [r["file_name"] for r in loaded.select("file_name").collect()]
            rows = stored_film_rows(spark, root, keys)
        else:
            rows = film_rows(winner_cells.withColumnRenamed("row_index", "row_id"))
        if load_from:
            files.replace_partitions(
                rows,
                f"{root}/films",
                "submission",
                loaded.select(F.col("file_name").alias("submission")),
            )
    finally:
        winner_cells.unpersist()
    new_state = loaded.select("file_name", "submission_id", "submitted_at")
    if state is not None:
        merged = state.unionByName(new_state)
        new_state = merged.groupBy("file_name").agg(F.max(_order(merged)).alias("b")).select(
            "file_name", "b.submission_id", "b.submitted_at"
        )
    write_table(new_state, root, "gate_state")
    return decisions


def film_submission_gate(
    spark: SparkSession, source_dir: str, root: str | None = None, if_exists: str = "replace"
) -> DataFrame:
    """Validate all logged submissions and return the resulting partitioned film table."""
    root = root or job_root(spark, "film_submission_gate")
    log, cells = submissions(spark, source_dir)
    apply_submissions(spark, log, cells, root, if_exists)
    return files.read_films(spark, f"{root}/films")


def submit_table(df: DataFrame, contract: Contract, root: str, name: str) -> DataFrame:
    """Submit one table under a file name; return it as loaded, with ``submission`` first.

    An unsafe name raises ``ValueError`` and a table that breaks the contract
    ``ContractViolation`` with every failure; both leave storage as it was.
    An accepted table is stored as CSV with all its columns and loaded as that
    name's partition of ``films``, in place of an earlier one, in the same layout as
    the gate's tables: the rows are numbered from 0.  Empty text becomes null.
    Columns hold text or numbers; none is named ``submission`` or ``row_id``.
    """
    files.check_key(name)
    spark = df.sparkSession
    table = df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])
    table = numbered(table, contract)
    key = spark.createDataFrame([(name,)], "submission string")
    keyed = table.withColumn("submission", F.lit(name))
    files.write_csv_files(keyed.withColumnRenamed("submission", "file_name"), f"{root}/film-files", "file_name", "row_id", df.columns, key.toDF("file_name"))
    files.replace_partitions(keyed, f"{root}/films", "submission", key)
    return files.read_partitioned(spark, f"{root}/films", keyed.schema, "submission", [name]).select("submission", *df.columns)


def numbered(table: DataFrame, contract: Contract) -> DataFrame:
    """The rows of a table that meets ``contract``, stored, with ``row_id`` from 0 in their stored order.

    A row's number is its place in its stored file plus the rows of the files before;
    one count for each file is all that is put in order.
    """
    validate(table, contract)
    placed = stored(table, "submitted-table").select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_at"))
    sizes = placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_file", before.alias("_before"))
    return placed.join(starts, "_file").select((F.col("_before") + F.col("_at")).alias("row_id"), *table.columns)


def submit_film_table(spark: SparkSession, source_dir: str, name: str = "films.csv", root: str | None = None) -> DataFrame:
    """Submit all complete and well rated film rows as one table under ``name``."""
    cells = landed(spark, source_dir, "submission_rows").dropDuplicates(["submission_id", "row_index"])
    rating = F.when(F.col("rating").rlike(WHOLE_TEXT_PATTERN), F.col("rating").try_cast("bigint"))
    films = cells.withColumn("rating", rating).where("name != '' and lead_actor != '' and rating between 0 and 10")
    films = films.select("submission_id", "row_index", "name", "lead_actor", "rating", "extra")
    return submit_table(films, FILM_CONTRACT, root or job_root(spark, "submit_film_table"), name)


def film_submission_decisions(
    spark: SparkSession, source_dir: str, root: str | None = None, if_exists: str = "replace"
) -> DataFrame:
    """What the gate did with every submission, and how many checks it failed.

    ``decision`` is ``loaded`` (its table fills its name's partition at the
    end), ``superseded`` (accepted, then replaced by a later accepted one),
    ``rejected`` (failed the contract), ``refused_name`` (unsafe file name)
    or, with ``if_exists="error"``, ``refused_exists``.
    """
    root = root or job_root(spark, "film_submission_gate")
    log, cells = submissions(spark, source_dir)
    return apply_submissions(spark, log, cells, root, if_exists).select(
        "submission_id", "file_name", "failures", "decision"
    )


def film_submission_gate_first_wins(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """The gate where a loaded file name is never replaced; later submissions are refused."""
    return film_submission_gate(spark, source_dir, root, if_exists="error")


def default_partition_key(spark: SparkSession, source_dir: str) -> str:
    """The valid file name whose latest accepted submission is the most recent."""
    log, cells = submissions(spark, source_dir)
    d = decide(log, cells).where(F.col("accepted") & F.col("valid_name"))
    row = d.agg(F.max(F.struct("submitted_at", "submission_id", "file_name")).alias("b")).first()
    if row["b"] is None:
        raise ValueError("no accepted submission with a valid file name")
    return row["b"]["file_name"]


def film_partition_load(
    spark: SparkSession, source_dir: str, key: str | None = None, root: str | None = None
) -> DataFrame:
    """Store the latest accepted submission of file name ``key`` and load it as partition ``key``.

    An unsafe ``key``, or one without an accepted submission, fails before
    anything is written.  Other partitions are untouched.
    """
    key = files.check_key(key if key is not None else default_partition_key(spark, source_dir))
    root = root or job_root(spark, "film_partition_load")
    log, cells = submissions(spark, source_dir)
    mine = log.where(F.col("file_name") == F.lit(key))
    d = decide(mine, cells_of(cells, mine))
    best = d.where(F.col("accepted")).agg(F.max(_order(d)).alias("b")).first()["b"]
    if best is None:
        raise ValueError(f"file name {key!r} has no accepted submission")
    one = mine.where(F.col("submission_id") == F.lit(best["submission_id"]))
    apply_submissions(spark, one, cells_of(cells, one), root, tag=f"load-{key}", load_from="csv")
    return files.read_films(spark, f"{root}/films", [key])


def read_film_partition(
    spark: SparkSession, source_dir: str, key: str | None = None, root: str | None = None
) -> DataFrame:
    """Rows of partition ``key`` of the film table the gate leaves; none if never loaded.

    With ``root`` the gate's stored table there is read; otherwise the gate
    runs first into a new root.  Without ``key``, the name loaded from the
    most recent submission is read.  The read lists and scans only the
    partition's own folder.
    """
    if root is None:
        root = job_root(spark, "film_submission_gate")
        log, cells = submissions(spark, source_dir)
        apply_submissions(spark, log, cells, root)
    if key is None:
        loaded = read_table(spark, root, "decisions").where(F.col("decision") == "loaded")
        best = loaded.agg(F.max(F.struct("submitted_at", "submission_id", "file_name")).alias("b")).first()["b"]
        if best is None:
            raise ValueError("the gate loaded no submission")
        key = best["file_name"]
    return files.read_films(spark, f"{root}/films", [files.check_key(key)])


def recover_film_loads(spark: SparkSession, root: str) -> DataFrame:
    """Load every stored file whose partition of the film table has other rows than the file.

    For use after loads failed while their files had been stored.  Returns one row per
    stored file: ``action`` is ``unchanged``, ``loaded`` (the partition had no rows) or
    ``reloaded``, and ``n_rows`` counts the file's rows.  Partitions that equal their files
    are not written.  A run that stops part-way can be repeated: it finds what is left.

    Both sides meet in one aggregate over whole rows, so the largest file is spread over
    many tasks and equal text is told apart from similar text.
    """
    in_files = stored_film_rows(spark, root)
    in_table = files.read_films(spark, f"{root}/films")
    side = lambda rows, of_file: rows.select(*files.FILM_COLUMNS, F.lit(of_file).alias("_of_file"))
    rows = side(in_files, 1).union(side(in_table, 0)).groupBy(*files.FILM_COLUMNS).agg(
        F.sum("_of_file").alias("_filed"), F.sum(1 - F.col("_of_file")).alias("_loaded")
    )
    compared = rows.groupBy("submission").agg(
        F.max(F.col("_filed") != F.col("_loaded")).alias("_differs"),
        F.sum("_filed").alias("n_rows"),
        F.sum("_loaded").alias("_loaded"),
    )
    names = files.stored_keys(spark, f"{root}/film-files", "file_name").toDF("submission")
    action = F.when(~F.coalesce("_differs", F.lit(False)), "unchanged").when(F.col("_loaded") == 0, "loaded").otherwise("reloaded")
    report = names.join(compared, "submission", "left").select(
        "submission", action.alias("action"), F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )
    # Stored first: the table it compares with is about to change.
    report = stored(report, "film-load-recovery")
    due = report.where("action != 'unchanged'").select("submission")
    if not due.isEmpty():
        due_rows = lookup_join(in_files, due.toDF("_due"), "submission", "_due", "left_semi")
        files.replace_partitions(due_rows, f"{root}/films", "submission", due)
    return report


# --- stored files and names -------------------------------------------------------------


def latest_submission_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact file name: the submission that last replaced it, and how many there were."""
    log = landed(spark, source_dir, "submission_log")
    best = log.groupBy("file_name").agg(
        F.max(_order(log)).alias("b"), F.count(F.lit(1)).alias("n_submissions")
    )
    return best.select("file_name", "b.submission_id", "b.submitted_at", "n_submissions")


def submission_file_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exact file name: whether it is a safe storage key, and its number of submissions."""
    log = landed(spark, source_dir, "submission_log")
    return log.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_submissions")).select(
        "file_name", is_safe_key(F.col("file_name")).alias("valid"), "n_submissions"
    )


def submission_csv_roundtrip(
    spark: SparkSession, source_dir: str, root: str | None = None
) -> DataFrame:
    """Store the latest submission of each valid file name as CSV and read every cell back as text."""
    root = root or job_root(spark, "submission_csv_roundtrip")
    log, cells = submissions(spark, source_dir)
    valid = log.where(is_safe_key(F.col("file_name")))
    latest = valid.groupBy("file_name").agg(F.max(_order(valid)).alias("b")).select(
        "file_name", F.col("b.submission_id").alias("_sid")
    )
    rows = lookup_join(cells, latest, "submission_id", "_sid", "inner").dropDuplicates(["submission_id", "row_index"])
    files.write_csv_files(rows, f"{root}/submission-files", "file_name", "row_index", CELL_COLUMNS, latest)
    schema = T.StructType(
        [T.StructField("row_id", T.LongType())] + [T.StructField(c, T.StringType()) for c in CELL_COLUMNS]
    )
    back = files.read_csv_files(spark, f"{root}/submission-files", "file_name", schema)
    return back.select(F.col("file_name").alias("submission"), "row_id", *CELL_COLUMNS)


def _inferred_type(c: Column) -> Column:
    """Type a reader would infer from the non-null cells of a column (aggregate)."""
    present = c.isNotNull() & (c != F.lit(""))
    whole = c.rlike(WHOLE_TEXT_PATTERN) & c.try_cast("bigint").isNotNull()
    not_long = F.count_if(present & ~whole)
    not_double = F.count_if(present & ~c.rlike(DECIMAL_TEXT_PATTERN))
    n = F.count_if(present)
    return (
        F.when(n == 0, F.lit("string"))
        .when(not_long == 0, F.lit("bigint"))
        .when(not_double == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )


def inferred(table: DataFrame, key: str) -> DataFrame:
    """Cells of stored tables with the types that a reader infers from each file by itself.

    ``table`` is what ``read_csv_tables`` gives.  One row per cell: ``column_name``,
    ``inferred_type``, and the value in the one of ``bigint_value``, ``double_value`` and
    ``string_value`` that fits; all three are null for an empty cell.
    """
    cells = F.inline(F.arrays_zip(F.col("names").alias("column_name"), F.col("cells").alias("cell")))
    types = table.select(key, cells).groupBy(key, "column_name").agg(_inferred_type(F.col("cell")).alias("inferred_type"))
    # One row per file: its columns with their types.
    of_file = types.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "inferred_type"))).alias("_types"))
    typed = lookup_join(table, of_file.withColumnRenamed(key, "_key"), key, "_key", "inner", measure=False)
    typed = typed.select(key, "row_id", "_types", cells).withColumn("inferred_type", F.col("_types")[F.col("column_name")])
    value = lambda kind: F.when(F.col("inferred_type") == kind, F.col("cell").try_cast(kind)).alias(f"{kind}_value")
    return typed.select(key, "row_id", "column_name", "inferred_type", value("bigint"), value("double"), value("string"))


def load_film_files_inferred(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load every stored film file with column types inferred from its own cells.

    The gate stores the accepted file of each name first.  No schema is declared, so a
    column may have different types in two files: titles such as ``1917`` alone make
    ``name`` a whole number.
    """
    root = root or job_root(spark, "load_film_files_inferred")
    log, cells = submissions(spark, source_dir)
    apply_submissions(spark, log, cells, root, load_from=None)
    table = files.read_csv_tables(spark, f"{root}/film-files", "file_name")
    return inferred(table, "file_name").withColumnRenamed("file_name", "submission")


def infer_submission_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per submission and name in its header: the type that a reader of the stored file would infer.

    Names are reported as written; ``table_cells`` says which cells each has.
    Copies of a row are combined first; the types are then one partial aggregate per
    submission.
    """
    log, cells = submissions(spark, source_dir)
    dedup = cells.dropDuplicates(["submission_id", "row_index"])
    types = dedup.groupBy("submission_id").agg(*[_inferred_type(F.col(c)).alias(c) for c in CELL_COLUMNS])
    named = log.select("submission_id", column_names().alias("names")).join(types, "submission_id", "left")
    columns = F.arrays_zip(F.col("names").alias("column_name"), table_cells("names").alias("inferred_type"))
    return named.select("submission_id", F.inline(columns).alias("column_name", "inferred_type")).fillna("string", ["inferred_type"])
