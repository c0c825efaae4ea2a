"""Mixing corpus sources to target weights.

The mix is planned in equal blocks of words.  Every source is dealt over
shards by a seeded hash, so that a source holding most of the corpus is spread
over many tasks.  Sainte-Laguë apportionment gives each shard a whole number of
blocks in proportion to its source's target, and the shard's documents, laid
end to end in seeded order, fill those blocks.  A shard that owes more blocks
than it holds starts over, so its documents repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytables.session import stored

WORD = r"[^\x20\x09-\x0D]+"

#: Words of one block.
BLOCK_WORDS = 32
#: Words (and documents) of one shard, until the corpus needs more than MAX_SHARDS of them.
SHARD_WORDS = 100_000
MAX_SHARDS = 16_000


def word_count(text: Column) -> Column:
    """Number of words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float) -> DataFrame:
    """Target words of each source: ``source, source_size, n_docs, target``.

    Sources in code point order, null last, take ``weights`` in turn and share
    ``total_share`` of all words by weight.  A target stops at ``max_repeat``
    times its source's size; what is left over is shared again by weight among
    the others.  That fixed point is found in one pass: with sources ordered by
    how soon they fill up, the common share per weight is the greatest one that
    the source setting it can still bear.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
        .withColumn("_w", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
        .withColumn("_cap", F.col("source_size") * F.lit(float(max_repeat)))
        .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(total_share)) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_per", F.col("_left") / F.sum("_w").over(onward))
        .withColumn("_per", F.max(F.when(F.col("_per") * F.col("_w") <= F.col("_cap"), F.col("_per"))).over(everything))
    )
    target = F.least(F.col("_cap"), F.coalesce(F.col("_per") * F.col("_w"), F.col("_cap")))
    return ranked.select("source", "source_size", "n_docs", target.alias("target"))


def apportion(parties: DataFrame, seats: int, keys: Sequence[str], weight: str) -> DataFrame:
    """Sainte-Laguë apportionment: ``keys`` and ``seats`` (long) of every party.

    ``seats`` go one by one to the highest quotient ``weight / (2 * held + 1)``,
    ties to the smaller keys.  Instead of dealing all of them, a divisor that
    surely hands out too few gives each party its first seats by rounding; only
    the few still open are ranked by quotient, at most about four rows a party.
    """
    total = parties.agg(F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n")).first()
    if not total["w"] or seats <= 0:
        return parties.select(*keys, F.lit(0).cast("long").alias("seats"))
    few = max(0.0, seats - total["n"] / 2) / total["w"]
    many = (seats + total["n"] / 2) / total["w"]
    first = parties.select(
        *keys,
        F.col(weight).alias("_w"),
        F.floor(F.col(weight) * F.lit(few) + 0.5).alias("_held") if few else F.lit(0).cast("long").alias("_held"),
    )
    still_open = seats - first.agg(F.sum("_held")).first()[0]
    order = [F.col("_q").desc(), *[F.col(k).asc_nulls_last() for k in keys], F.col("_seat")]
    last = F.greatest(F.col("_held"), F.floor(F.col("_w") * F.lit(many) + 0.5) + 1)
    won = (
        first.where(F.col("_w") > 0)
        .withColumn("_seat", F.explode(F.sequence(F.col("_held"), last)))
        .withColumn("_q", F.col("_w") / (2 * F.col("_seat") + 1))
        .orderBy(*order)
        .limit(max(0, int(still_open)))
        .select(*keys, F.lit(1).cast("long").alias("_n"))
    )
    return first.select(*keys, F.col("_held").alias("_n")).unionByName(won).groupBy(*keys).agg(F.sum("_n").alias("seats"))


def _sized(docs: DataFrame, *columns: Column) -> DataFrame:
    """Id, source and size of every row, with the hash of its text where it has no id, and ``columns``."""
    own = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), own.alias("_own"), *columns)


def _planned(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeat: float = 2.0,
    seed: int = 17,
    block_words: int = BLOCK_WORDS,
) -> tuple[DataFrame, DataFrame, Callable[[DataFrame, DataFrame], DataFrame]]:
    """Sizes of all rows, the quota of each shard, and how to lay sized rows into the quotas."""
    sizes = stored(_sized(docs), "mix-sizes")
    sources = source_targets(sizes, weights, total_share, max_repeat)
    corpus = sources.agg(F.sum(F.col("source_size") + F.col("n_docs")).alias("n"), F.sum("target").alias("t")).first()
    shard_words = max(SHARD_WORDS, (corpus["n"] or 0) / MAX_SHARDS)
    plan = sources.select(
        F.col("source").alias("_source"),
        "source_size",
        "target",
        F.greatest(F.lit(1), F.ceil((F.col("source_size") + F.col("n_docs")) / F.lit(shard_words))).alias("_shards"),
    )

    def deal(rows: DataFrame) -> DataFrame:
        return (
            rows.join(plan, F.col("source").eqNullSafe(F.col("_source")))
            .drop("_source")
            .withColumn("_at", F.xxhash64(F.lit(seed), "doc_id", "size", "_own"))
            .withColumn("_shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "_own"), F.col("_shards")))
        )

    shards = deal(sizes).groupBy("source", "_shard").agg(
        F.sum("size").alias("_words"),
        (F.first("target") * F.sum("size") / F.greatest(F.first("source_size"), F.lit(1))).alias("_weight"),
    )
    # The offset keeps a sum of doubles that lies halfway between two whole
    # numbers from being rounded either way, as its addends' order varies.
    blocks = int((corpus["t"] or 0) / block_words + 0.51)
    quotas = apportion(shards, blocks, ["source", "_shard"], "_weight").select(
        F.col("source").alias("_source"), F.col("_shard").alias("_s"), "seats"
    )
    in_shard = Window.partitionBy("source", "_shard")
    end = F.sum("size").over(in_shard.orderBy("_at", "doc_id", "size", "_own").rowsBetween(Window.unboundedPreceding, 0))
    quota = F.least(F.col("seats") * F.lit(block_words), F.floor(F.col("_words") * F.lit(float(max_repeat))))
    passes = F.coalesce(F.floor(F.col("_quota") / F.nullif(F.col("_words"), F.lit(0))), F.lit(0))
    rest = F.col("_quota") - passes * F.col("_words") - F.col("_start")
    taken = passes * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))

    def lay(rows: DataFrame, quotas: DataFrame) -> DataFrame:
        laid = deal(rows).withColumn("_start", end - F.col("size")).withColumn("_words", F.sum("size").over(in_shard))
        return (
            laid.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_s")))
            .withColumn("_quota", quota)
            .withColumn("taken", taken.cast("long"))
        )

    return sizes, quotas, lay


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken`` for every row
    of ``docs``, which needs ``doc_id, text, source``; other columns are ignored.
    ``taken`` counts repeats and is at most ``max_repeat`` times ``size``.  The
    last document of a shard's quota may be taken in part, from its start.

    Options are ``weights`` (3, 1, 2), ``total_share`` (1.5), ``max_repeat`` (2),
    ``seed`` and ``block_words``.

    Null or empty texts have size 0 and nothing is taken of them.  A null source
    is a source of its own.  Repeated rows each count.  An empty table gives an
    empty result.  Equal input and seed give equal results.
    """
    sizes, quotas, lay = _planned(docs, **options)
    return lay(sizes, quotas).select("doc_id", "source", "size", "source_size", "target", "taken")


def materialize_mix(docs: DataFrame, max_repeat: float = 2.0, **options) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``; options are those of ``mix_sources``.

    A document appears whole, once for each full time it is taken.  Of those
    taken in part, at most one a shard, a source gets as many once more as bring
    it nearest to its target without passing ``max_repeat`` times its size.
    Documents of which nothing is taken do not appear.  Rows with null or
    repeated ids each count for themselves.
    """
    sizes, quotas, lay = _planned(docs, max_repeat=max_repeat, **options)
    quotas = stored(quotas, "mix-quotas")
    part = F.col("taken") % F.col("size")
    shards = lay(sizes, quotas).where("taken > 0").groupBy("source", "_shard").agg(
        F.sum(F.col("taken") - part).alias("_whole"),
        F.max(F.when(part > 0, F.col("size"))).alias("_open"),
        F.max(F.when(part > 0, part / F.col("size"))).alias("_share"),
        F.first("target").alias("_target"),
        (F.first("source_size") * F.lit(float(max_repeat))).alias("_most"),
    )
    of_source = Window.partitionBy("source")
    most_taken_first = of_source.orderBy(F.col("_share").desc_nulls_last(), "_shard").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_whole").over(of_source) + F.sum("_open").over(most_taken_first)
    completed = (
        shards.withColumn("_total", total)
        .where((F.col("_total") - F.col("_open") / 2 <= F.col("_target")) & (F.col("_total") <= F.col("_most")))
        .select(F.col("source").alias("_of"), F.col("_shard").alias("_in"), F.lit(1).alias("_more"))
    )
    chosen = quotas.join(completed, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_s") == F.col("_in")), "left")
    chosen = stored(chosen.select("_source", "_s", "seats", F.coalesce("_more", F.lit(0)).alias("_more")), "mix-quotas")
    copies = F.floor(F.col("taken") / F.col("size")) + F.when(part > 0, F.col("_more")).otherwise(0)
    return (
        lay(_sized(docs, F.struct(*docs.columns).alias("_row")), chosen)
        .where("taken > 0")
        .select("_row", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
        .select("_row.*")
    )
