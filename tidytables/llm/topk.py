"""Exact top-k search by inner product over whole-number vectors.

Candidates are dealt over ranges of about equal size by a hash of their ids.  Inside
a range, vectors that point the same way are put into one block, and each block knows the greatest and smallest
value of every dimension.  Summed per query, these bound any score in the
block.  A query visits its blocks from the highest bound down and stops when a
bound falls below its k-th best score so far, so no result is ever missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Candidates of one range, queries scored together, vectors in a block.
RANGE_ROWS = 4096
QUERY_ROWS = 4096
BLOCK_ROWS = 64

HITS = "query_id long, vec_id long, score long"


def scaled(vector: Column, factor: float = 1024.0) -> Column:
    """``floor(factor * x)`` of every component; null if a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.when(F.forall(vector, finite), F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double"))))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def search_range(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The hits of every query among ``rows`` that can be in its top k; both have ``id`` and ``vector``."""
    empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
    if queries.empty or rows.empty:
        return empty
    width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max(), 1)
    q, x = _matrix(queries["vector"], width), _matrix(rows["vector"], width)
    q_ids, ids = queries["id"].to_numpy(), rows["id"].to_numpy()
    # Doubles hold whole numbers up to 2**53 exactly and multiply much faster.
    if float(np.abs(q).max()) * float(np.abs(x).max()) * width < 2**53:
        q, x = q.astype(np.float64), x.astype(np.float64)
    # Vectors whose largest components agree in place and sign lie side by side.
    lead = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :3]
    signed = lead * 2 + (np.take_along_axis(x, lead, 1) < 0)
    order = np.lexsort(signed.T[::-1])
    x, ids = x[order], ids[order]
    cuts = range(0, len(x), BLOCK_ROWS)
    high = np.stack([x[c : c + BLOCK_ROWS].max(0) for c in cuts])
    low = np.stack([x[c : c + BLOCK_ROWS].min(0) for c in cuts])
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    bounds = up @ high.T + down @ low.T
    visit = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(q), k), np.iinfo(np.int64).min if x.dtype == np.int64 else -np.inf, x.dtype)
    hits: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    active = np.arange(len(q))
    for step in range(len(high)):
        block = visit[active, step]
        active = active[go := bounds[active, block] >= best[active, 0]]
        if not len(active):
            break
        block = block[go]
        for b in np.unique(block):
            who = active[block == b]
            part = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS)
            scores = q[who] @ x[part].T
            own = q_ids[who][:, None] == ids[part][None, :]
            at, column = np.nonzero((scores >= best[who, :1]) & ~own)
            if not len(at):
                continue
            hits.append((who[at], ids[part][column], scores[at, column]))
            others = np.where(own, best[who, :1], scores)
            best[who] = np.sort(np.partition(np.concatenate([best[who], others], 1), -k, 1)[:, -k:], 1)
    if not hits:
        return empty
    who, found, scores = (np.concatenate(part) for part in zip(*hits))
    keep = scores >= best[who, 0]
    who, found, scores = who[keep], found[keep], scores[keep]
    order = np.lexsort((found, -scores, who))
    who, found, scores = who[order], found[order], scores[order]
    start = np.concatenate([[True], who[1:] != who[:-1]])
    place = np.arange(len(who)) - np.maximum.accumulate(np.where(start, np.arange(len(who)), 0))
    top = place < k
    return pd.DataFrame({"query_id": q_ids[who[top]], "vec_id": found[top], "score": scores[top].astype(np.int64)})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates of highest inner product for every query.

    Both inputs have ``id`` (whole number) and ``vector`` (array of whole
    numbers); other columns are ignored.  Returns ``query_id, rank, vec_id,
    score`` with ranks from 1; equal scores go to the smaller id, and a row with
    the query's own id is no candidate.  All are returned if there are fewer.

    Rows with a null id or vector take no part; a shorter vector counts as
    filled up with zeros; an empty side gives an empty result.  Repeated rows
    of one id count once.
    """
    rows = candidates.where("id is not null and vector is not null").select("id", "vector")
    asked = queries.where("id is not null and vector is not null").select("id", "vector")
    n_ranges = max(1, -(-rows.count() // RANGE_ROWS))
    chunks = max(1, -(-asked.count() // QUERY_ROWS))
    place = F.pmod(F.xxhash64("id"), F.lit(n_ranges)).cast("int")
    ranged = rows.withColumn("_range", place).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    ranges = rows.sparkSession.range(n_ranges).select(F.col("id").cast("int").alias("_range"))
    packed = (
        asked.withColumn("_chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))
        .groupBy("_chunk")
        .agg(F.collect_list(F.struct("id", "vector")).alias("_queries"))
    )
    # Every range meets every set of queries once: as many copies of a set as there are ranges.
    everywhere = (
        ranges.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
        .join(packed, "_chunk")
        .select("_range", "_chunk", F.inline("_queries"))
    )

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return search_range(left.drop_duplicates("id"), right.drop_duplicates("id"), k)

    found = everywhere.groupBy("_range", "_chunk").cogroup(ranged.groupBy("_range", "_chunk")).applyInPandas(score, HITS)
    best_first = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
