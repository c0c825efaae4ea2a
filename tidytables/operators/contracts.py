"""Table contracts: declared columns, types, missing values and bounds.

A :class:`Contract` lists :class:`Field` declarations.  Two checkers apply it:

* :func:`report` checks one typed DataFrame (its schema, then one aggregate
  over its rows for missing values and bounds);
* :func:`submission_checks` checks many submitted tables at once, given as
  text cells ``(table key, row index, one column per field)`` plus a header
  per table, in one distributed aggregation.

Both return report rows ``(column_name, check_name, violations)`` with check
names ``exists``, ``dtype``, ``not_null``, ``ge`` and ``le``; every failure is
reported at once instead of stopping at the first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidytables.operators.joins import lookup_join

# A whole number as submitted text: optional sign and ASCII digits, nothing else.
WHOLE_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)

REPORT_SCHEMA = "column_name string, check_name string, violations bigint"


@dataclass(frozen=True)
class Field:
    """One declared column: its type (``string``, ``bigint`` or ``double``) and rules."""

    name: str
    dtype: str
    nullable: bool = False
    ge: float | None = None
    le: float | None = None

    @property
    def integral(self) -> bool:
        return self.dtype in ("bigint", "int", "integer", "long")


@dataclass(frozen=True)
class Contract:
    """An ordered set of declared columns; extra columns and any order are allowed."""

    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


# The film contract: title and lead actor as text, an integral rating from 0 to 10.
FILM_CONTRACT = Contract(
    (
        Field("name", "string"),
        Field("lead_actor", "string"),
        Field("rating", "bigint", ge=0, le=10),
    )
)


class ContractViolation(ValueError):
    """Raised by :func:`validate`; carries the report rows."""

    def __init__(self, rows):
        self.rows = rows
        super().__init__(
            "table violates its contract: "
            + "; ".join(f"{r['column_name']}.{r['check_name']}={r['violations']}" for r in rows)
        )


def _type_ok(field: Field, dtype: T.DataType) -> bool:
    if field.integral:
        return isinstance(dtype, INTEGRAL_TYPES)
    if field.dtype == "double":
        return isinstance(dtype, FLOATING_TYPES)
    return isinstance(dtype, T.StringType)


def report(df: DataFrame, contract: Contract) -> DataFrame:
    """All contract failures of one typed DataFrame, as report rows with violations > 0.

    Column presence and types come from the schema, without coercion (a
    double ``rating`` fails even when every value is whole).  Missing values
    (null, and NaN in floating columns) and bounds are counted in a single
    aggregate; absent columns get no row checks and mistyped ones no bound
    checks.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    static: list[tuple[str, str, int]] = []
    counted: list[tuple[str, str, Column]] = []
    for f in contract.fields:
        if f.name not in types:
            static.append((f.name, "exists", 1))
            continue
        typed = _type_ok(f, types[f.name])
        if not typed:
            static.append((f.name, "dtype", 1))
        c = F.col(f.name)
        if not f.nullable:
            missing = c.isNull()
            if isinstance(types[f.name], FLOATING_TYPES):
                missing = missing | F.isnan(c)
            counted.append((f.name, "not_null", F.count_if(missing)))
        if typed and f.ge is not None:
            counted.append((f.name, "ge", F.count_if(c < F.lit(f.ge))))
        if typed and f.le is not None:
            counted.append((f.name, "le", F.count_if(c > F.lit(f.le))))
    spark = df.sparkSession
    rows = spark.createDataFrame(static, REPORT_SCHEMA)
    if counted:
        agg = df.agg(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("column_name"),
                        F.lit(k).alias("check_name"),
                        v.cast("bigint").alias("violations"),
                    )
                    for n, k, v in counted
                ]
            ).alias("r")
        ).select(F.inline("r"))
        rows = rows.unionByName(agg)
    return rows.where(F.col("violations") > 0)


def validate(df: DataFrame, contract: Contract) -> DataFrame:
    """Return ``df`` when it meets the contract; raise :class:`ContractViolation` otherwise."""
    failures = report(df, contract).collect()
    if failures:
        raise ContractViolation([r.asDict() for r in failures])
    return df


def _blank(c: Column) -> Column:
    """An empty or null cell is a missing value; white space is a value."""
    return c.isNull() | (c == F.lit(""))


def submission_checks(
    tables: DataFrame,
    cells: DataFrame,
    contract: Contract,
    key: str = "submission_id",
    header: str = "header",
    row: str = "row_index",
) -> DataFrame:
    """Check many submitted tables at once; one row per table with a ``report`` array.

    ``tables`` has one row per table with its ``header`` (column names in
    order); ``cells`` has one row per data row with one text column per
    declared field.  Rows landed twice (same key and row index) count once:
    per-row flags are first combined per (table, row), then summed per table;
    both steps are partial aggregates, so a very large table never sits whole
    in one task.  ``n_rows`` counts the distinct data rows of each table.
    The ``report`` array holds every check of the table,
    ``violations`` 0 included, as structs ``(column_name, check_name,
    violations)``.
    """
    flag_exprs = []
    for f in contract.fields:
        c = F.col(f.name)
        flag_exprs.append(F.max(_blank(c).cast("int")).alias(f"_null_{f.name}"))
        if f.integral:
            whole = ~_blank(c) & c.rlike(WHOLE_TEXT_PATTERN)
            flag_exprs.append(F.max((~_blank(c) & ~whole).cast("int")).alias(f"_bad_{f.name}"))
            number = F.when(whole, c.try_cast("double"))
            if f.ge is not None:
                flag_exprs.append(F.max((number < F.lit(f.ge)).cast("int")).alias(f"_lt_{f.name}"))
            if f.le is not None:
                flag_exprs.append(F.max((number > F.lit(f.le)).cast("int")).alias(f"_gt_{f.name}"))
    per_row = cells.groupBy(key, row).agg(*flag_exprs)
    sums = [
        F.sum(F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
        for c in per_row.columns
        if c.startswith("_")
    ]
    per_table = per_row.groupBy(key).agg(*sums, F.count(F.lit(1)).alias("n_rows"))
    joined = tables.join(per_table, key, "left")

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    entries = []
    for f in contract.fields:
        present = F.array_contains(F.col(header), F.lit(f.name))

        def entry(check: str, v: Column, name: str = f.name) -> Column:
            return F.struct(
                F.lit(name).alias("column_name"),
                F.lit(check).alias("check_name"),
                v.cast("bigint").alias("violations"),
            )

        entries.append(entry("exists", F.when(present, 0).otherwise(1)))
        typed = present
        if f.integral:
            bad = n(f"_bad_{f.name}") > 0
            entries.append(F.when(present, entry("dtype", F.when(bad, 1).otherwise(0))))
            typed = present & ~bad
        else:
            entries.append(F.when(present, entry("dtype", F.lit(0))))
        if not f.nullable:
            entries.append(F.when(present, entry("not_null", n(f"_null_{f.name}"))))
        if f.integral and f.ge is not None:
            entries.append(F.when(typed, entry("ge", n(f"_lt_{f.name}"))))
        if f.integral and f.le is not None:
            entries.append(F.when(typed, entry("le", n(f"_gt_{f.name}"))))
    report_col = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return joined.select(*tables.columns, n("n_rows").alias("n_rows"), report_col.alias("report"))


def report_rows(checks: DataFrame, key: str = "submission_id") -> DataFrame:
    """Flatten :func:`submission_checks` into ``(key, column_name, check_name, violations)``."""
    return checks.select(key, F.inline("report"))


def failures_count(report_col: Column) -> Column:
    """Number of failed checks in a ``report`` array."""
    return F.size(F.filter(report_col, lambda e: e["violations"] > 0)).cast("bigint")


def failing_cells(
    tables: DataFrame,
    cells: DataFrame,
    contract: Contract,
    key: str = "submission_id",
    header: str = "header",
    row: str = "row_index",
) -> DataFrame:
    """Every cell that breaks the contract: ``key, row, column_name, check_name, value``.

    Takes the same tables as :func:`submission_checks`, which counts per column; here each
    cell is judged alone, so a column with text in one row and a number out of bounds
    in another has both reported.  A cell fails one check at most: ``not_null``,
    ``dtype``, ``ge`` or ``le``.  Rows landed twice count once.

    Good rows are left out where they are read, so only bad ones meet the headers.
    """
    judged = []
    for f in contract.fields:
        c = F.col(f.name)
        check = F.when(_blank(c), F.lit(None if f.nullable else "not_null"))
        if f.integral:
            number = c.try_cast("double")
            check = check.when(~c.rlike(WHOLE_TEXT_PATTERN), "dtype")
            check = check if f.ge is None else check.when(number < F.lit(f.ge), "ge")
            check = check if f.le is None else check.when(number > F.lit(f.le), "le")
        judged.append(F.struct(F.lit(f.name).alias("column_name"), check.alias("check_name"), c.alias("value")))
    bad = cells.select(key, row, F.filter(F.array(*judged), lambda e: e["check_name"].isNotNull()).alias("_bad"))
    bad = bad.where(F.size("_bad") > 0).dropDuplicates([key, row])
    headers = tables.select(F.col(key).alias("_key"), F.col(header).alias("_header"))
    found = lookup_join(bad, headers, key, "_key", "inner").select(key, row, "_header", F.inline("_bad"))
    return found.where(F.array_contains("_header", F.col("column_name"))).drop("_header")
