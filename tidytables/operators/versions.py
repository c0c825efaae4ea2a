"""Current versions of records that arrive more than once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def instant(c: str | Column) -> Column:
    """An ISO-8601 text such as ``2025-08-10T08:06:03.216690Z`` as a timestamp."""
    return F.try_to_timestamp(F.col(c) if isinstance(c, str) else c)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Keep, for every key, the row that is greatest by ``order``.

    Rows equal in key and order must be copies, so the pick is unique.  The
    pick is one aggregation of ``max(struct(order..., row))``: Spark combines
    partial maxima on the map side before the shuffle, so a key that holds a
    large share of the rows never lands whole in one task.  Columns come
    back in their input order.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key]
    ordered = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in others],
    )
    best = df.groupBy(*key).agg(F.max(ordered).alias("_best"))
    return best.select(*[F.col(c) for c in key], *[F.col(f"_best.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def latest_person_versions(people: DataFrame) -> DataFrame:
    """One row per person ``url``: the greatest ``edited`` instant wins."""
    return latest_per_key(people, ["url"], [instant("edited")])


def latest_planet_versions(planets: DataFrame) -> DataFrame:
    """One row per planet ``url``: the greatest ``edited`` instant wins."""
    return latest_per_key(planets, ["url"], [instant("edited")])


#: Rows of a key are put in order within minutes, minutes within days, and days, so that no task gets them all.
MINUTE, DAY = 60_000_000, 86_400_000_000


def best_before(df: DataFrame, key: str, at: Column, value: Column, best: Callable[[Column], Column], name: str) -> DataFrame:
    """Add the ``best`` (``F.max`` or ``F.min``) ``value`` among the key's rows with a smaller ``at``.

    ``at`` is in microseconds.  Null where no row comes before.  Each minute and each
    day of a key is summed up by its best value; the best of earlier days, of earlier
    minutes of the day and of earlier rows of the minute are then compared.  No pairs
    are formed, and a key with very many rows spans many tasks.
    """
    better = F.greatest if best is F.max else F.least

    def earlier(within: list[str], order: str, of: str) -> Column:
        return best(of).over(Window.partitionBy(key, *within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1))

    timed = df.withColumn("_at", at).withColumn("_minute", F.floor(F.col("_at") / MINUTE)).withColumn("_value", value)
    minutes = timed.groupBy(key, "_minute").agg(best("_value").alias("_best")).withColumn("_day", F.floor(F.col("_minute") / (DAY // MINUTE)))
    days = minutes.groupBy(key, "_day").agg(best("_best").alias("_best"))
    days = days.select(key, "_day", earlier([], "_day", "_best").alias("_days_before"))
    minutes = minutes.withColumn("_minutes_before", earlier(["_day"], "_minute", "_best")).join(days, [key, "_day"])
    carried = minutes.select(key, "_minute", better("_days_before", "_minutes_before").alias("_carried"))
    in_minute = Window.partitionBy(key, "_minute").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    inside = timed.withColumn("_inside", best("_value").over(in_minute))
    found = inside.join(carried, [key, "_minute"])
    return found.select(*df.columns, better("_carried", "_inside").alias(name))


def late_versions(df: DataFrame, key: str, version: str, landed: str) -> DataFrame:
    """Versions that landed after a newer version of the same key had landed.

    Versions are distinct ``(key, version)`` pairs, ``version`` an ISO instant.
    A version is late when another version of its key has a greater version
    instant and a smaller landing time; ``newer_<version>`` is the greatest such.
    """
    versions = df.groupBy(key, version).agg(F.min(landed).alias(landed))
    newest = F.struct(instant(version).alias("ts"), F.col(version))
    prior = best_before(versions, key, F.unix_micros(landed), newest, F.max, "_prior")
    late = prior.where(F.col("_prior.ts") > instant(version))
    return late.select(key, version, landed, F.col("_prior").getField(version).alias(f"newer_{version}"))


def current_intervals(df: DataFrame, key: str, version: str, landed: str) -> DataFrame:
    """Every distinct version with the time during which it was its key's current one.

    The current version at a moment is the newest that had landed by then.  Adds
    ``current_from`` and ``current_to`` (start included, end excluded; both null for a
    version that was never current, the latter also for the one that still is) and
    ``is_current``.
    """
    versions = df.dropDuplicates([key, version])
    found = best_before(versions, key, -F.unix_micros(instant(version)), F.col(landed), F.min, "_newer_landed")
    was_current = F.col("_newer_landed").isNull() | (F.col("_newer_landed") > F.col(landed))
    return found.select(
        *df.columns,
        F.when(was_current, F.col(landed)).alias("current_from"),
        F.when(was_current, F.col("_newer_landed")).alias("current_to"),
        F.col("_newer_landed").isNull().alias("is_current"),
    )


def changes(df: DataFrame, key: str, version: str, skip: Sequence[str] = ()) -> DataFrame:
    """What differs between each version and the one before it, value by value.

    Text columns give the old and the new value if they differ.  Lists are compared as
    sets without nulls: an element that came has only a new value, one that went only
    an old one.  A key's first version gives no rows.

    Only instants are put in order.  A whole row then moves once, to the version that
    follows it, so that little more than the table itself is shuffled.
    """
    fields = [f for f in df.schema.fields if f.name not in (key, version, *skip)]
    versions = df.dropDuplicates([key, version]).select(key, version, *[f.name for f in fields])
    at = F.unix_micros(instant(version))
    instants = df.select(key, version).distinct()
    before = best_before(instants, key, at, F.struct(at.alias("_at"), version), F.max, "_before").where("_before is not null")
    links = before.select(key, version, F.col("_before").getField(version).alias("_previous"))
    rows = versions.select(F.col(key).alias("_key"), F.col(version).alias("_version"), F.struct(*[f.name for f in fields]).alias("_old"))
    followed = links.join(rows, (F.col(key) == F.col("_key")) & (F.col("_previous") == F.col("_version")))
    pairs = versions.join(followed.select(key, version, "_previous", "_old"), [key, version])

    def change(name: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    def went(name: str, elements: Column) -> Column:
        return F.transform(elements, lambda x: change(name, x, F.lit(None)))

    def came(name: str, elements: Column) -> Column:
        return F.transform(elements, lambda x: change(name, F.lit(None), x))

    found = []
    for f in fields:
        old, new = F.col("_old").getField(f.name), F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            old, new = (F.filter(F.coalesce(c, F.array().cast(f.dataType)), lambda x: x.isNotNull()) for c in (old, new))
            found += [went(f.name, F.array_except(old, new)), came(f.name, F.array_except(new, old))]
        else:
            found.append(F.filter(F.array(change(f.name, old, new)), lambda c: ~c["old_value"].eqNullSafe(c["new_value"])))
    return pairs.select(key, version, F.col("_previous").alias(f"previous_{version}"), F.inline(F.concat(*found)))
