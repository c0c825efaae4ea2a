"""K-means over whole-number vectors, with most distances left out by bounds.

A vector keeps an upper bound of the distance to its own centroid and a lower bound for
every other one, each with the round in which it was measured.  Centroids of all rounds
are kept, so a bound is loosened by how far its centroid lies from where it was then,
not by the sum of its moves since.  Only where a lower bound does not exceed the upper
one is the distance measured anew.  Distances are compared as whole numbers, so the
result is that of measuring all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytables.session import stored

#: Components up to this size give exact distances and sums in 64 bits.
LARGEST = 1 << 24
#: Room for the rounding of square roots.
SLACK = 1e-9

STATE = "id long, vector array<long>, cluster int, distance long, upper double, seen int, lower array<float>, lower_seen array<tinyint>"


def whole(vector: Column, scale: int) -> Column:
    """Every component as ``floor(scale * component)``."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def usable(vector: Column, size: int) -> Column:
    """True for vectors of ``size`` components, none of them null or non-finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) == size) & F.forall(vector, finite), F.lit(False))


def _measured(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(vectors - centroids).sum(-1)


def assign(vectors: np.ndarray, history: np.ndarray, state: dict[str, np.ndarray] | None) -> dict[str, np.ndarray]:
    """The nearest of the last centroids of ``history`` (round, centroid, component) for each vector.

    ``state`` is what this function returned in the round before; without one all
    distances are measured.
    """
    now, k, rows = len(history) - 1, history.shape[1], np.arange(len(vectors))
    centroids = history[now]
    if state is None:
        square = np.stack([_measured(vectors, c) for c in centroids], 1)
        cluster = square.argmin(1)
        lower, lower_seen = np.sqrt(square) * (1 - SLACK), np.zeros((len(vectors), k), np.int8)
        distance = square[rows, cluster]
    else:
        moved = np.sqrt(np.square(history - centroids).sum(-1))  # since each round, of each centroid
        cluster, distance = state["cluster"].astype(np.int64), state["distance"].copy()
        lower, lower_seen = state["lower"].astype(np.float64), state["lower_seen"].copy()
        upper = state["upper"] + moved[state["seen"], cluster]
        bound = lower - moved[lower_seen.astype(np.int64), np.arange(k)]
        bound[rows, cluster] = np.inf
        # Own distances first: exact ones for all, as they are part of the result in the end.
        open_rows = np.flatnonzero((bound <= upper[:, None] * (1 + SLACK)).any(1))
        own = _measured(vectors[open_rows], centroids[cluster[open_rows]])
        fails = bound[open_rows] <= np.sqrt(own)[:, None] * (1 + SLACK)
        at, other = np.nonzero(fails)
        square = np.full(fails.shape, np.iinfo(np.int64).max)
        square[np.arange(len(open_rows)), cluster[open_rows]] = own
        for part in np.array_split(np.arange(len(at)), max(1, len(at) // 100_000)):
            square[at[part], other[part]] = _measured(vectors[open_rows[at[part]]], centroids[other[part]])
        known = square < np.iinfo(np.int64).max
        exact = np.sqrt(np.where(known, square, 0)) * (1 - SLACK)
        lower[open_rows] = np.where(known, exact, lower[open_rows])
        lower_seen[open_rows] = np.where(known, now, lower_seen[open_rows])
        cluster[open_rows] = square.argmin(1)  # the first of equal ones
        distance[open_rows] = square.min(1)
        upper_now, seen = state["upper"].copy(), state["seen"].copy()
        upper_now[open_rows] = np.sqrt(distance[open_rows]) * (1 + SLACK)
        seen[open_rows] = now
        return {"cluster": cluster, "distance": distance, "upper": upper_now, "seen": seen, "lower": lower, "lower_seen": lower_seen}
    return {
        "cluster": cluster, "distance": distance, "upper": np.sqrt(distance) * (1 + SLACK), "seen": np.zeros(len(vectors), np.int32),
        "lower": lower, "lower_seen": lower_seen,
    }


def _matrix(column: pa.Array, n: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)


def _lists(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(table).ravel()).cast(kind))


def _round(rows: DataFrame, history: list[list[list[int]]]) -> DataFrame:
    """Assign all vectors to the last centroids; only the centroids of all rounds are sent along."""
    past = np.array(history, np.int64)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            vectors = _matrix(batch.column("vector"), n)
            if np.abs(vectors).max(initial=0) > LARGEST:
                raise ValueError(f"a component exceeds {LARGEST}")
            state = None
            if len(past) > 1:
                state = {c: batch.column(c).to_numpy() for c in ("cluster", "distance", "upper", "seen")}
                state |= {c: _matrix(batch.column(c), n) for c in ("lower", "lower_seen")}
            new = assign(vectors, past, state)
            # Stored as 32 bits: rounded down, a lower bound stays one.
            lower = np.nextafter(new["lower"].astype(np.float32), np.float32(-np.inf))
            columns = [
                batch.column("id"), batch.column("vector"), pa.array(new["cluster"].astype(np.int32)), pa.array(new["distance"]), pa.array(new["upper"]),
                pa.array(new["seen"].astype(np.int32)), _lists(lower, pa.float32()), _lists(new["lower_seen"], pa.int8()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in STATE.split(", ")])

    return rows.mapInArrow(assigned, STATE)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``id, vector`` (whole numbers, all of one length); returns the assignment and the centroids.

    The first centroids are the ``k`` vectors whose ids have the smallest seeded hashes
    (all vectors, if there are fewer).  In each round every vector goes to its nearest
    centroid, ties to the smaller number, and every centroid that has vectors moves to
    their mean, rounded down.  Then vectors are assigned once more.  The assignment has
    ``id, cluster, distance``, the distance squared.  Repeated rows each count; without
    vectors there are neither rows nor centroids.
    """
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(by_hash, "id", "vector").limit(k).collect()
    history = [[list(r["vector"]) for r in first]]
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), []
    rows, size = vectors, len(history[0][0])
    for _ in range(rounds):
        rows = stored(_round(rows, history), "clustered-vectors")
        sums = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.get("vector", F.lit(i))) for i in range(size)]).alias("sums"))
        moved = {r["cluster"]: [s // r["n"] for s in r["sums"]] for r in sums.collect()}
        history.append([moved.get(c, old) for c, old in enumerate(history[-1])])
    last = np.array(history[-1], np.int64)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                distance = _measured(_matrix(batch.column("vector"), len(batch)), last[batch.column("cluster").to_numpy()])
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("cluster"), pa.array(distance)], ["id", "cluster", "distance"])

    # Vectors whose bounds held were not measured in the last round.
    done = _round(rows, history).select("id", "vector", "cluster").mapInArrow(measured, "id long, cluster int, distance long")
    return stored(done, "clusters"), history[-1]


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add the sum of distances over each vector's cluster and over all, and a digest of its centroid."""
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    rows = [(c, sums.get(c, 0), sum(sums.values()), digest(v)) for c, v in enumerate(centroids)]
    known = assigned.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(known), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
