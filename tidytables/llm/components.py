"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytables.session import stored

#: Links that a task joins up at once.
LINKS_AT_ONCE = 1_000_000


def joined_up(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id of the links ``a, b``, and the smallest one that it can reach by them."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    label = np.arange(len(ids))
    while True:
        low = np.minimum(label[x], label[y])
        after = label.copy()
        for end in (x, y):
            np.minimum.at(after, label[end], low)
        after = after[after]
        if (after == label).all():
            return ids, ids[label]
        label = after


def _joined_up_in_tasks(links: DataFrame) -> DataFrame:
    """Fewer links between the same ids: from each id to the smallest it reaches by links of its task."""

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def found() -> pa.RecordBatch:
            ends = joined_up(*(np.concatenate([batch.column(i).to_numpy() for batch in waiting]) for i in (0, 1)))
            return pa.RecordBatch.from_arrays([pa.array(end) for end in ends], ["a", "b"])

        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= LINKS_AT_ONCE:
                yield found()
                waiting, n = [], 0
        if n:
            yield found()

    whole = links.where("a is not null and b is not null").select(F.col("a").cast("long"), F.col("b").cast("long"))
    return whole.mapInArrow(join_up, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``): the smallest id it can reach.

    Each task first joins up the links it has.  Then every id points at the smallest
    id known to be connected with it.  In each round the ids at both ends of a link
    learn the smaller of their targets, and so do those targets themselves; then every
    pointer jumps on to its target's target.  Rounds grow with the logarithm of the
    longest chain, and each is stored, so a lost executor repeats one round at most.
    """
    few = stored(_joined_up_in_tasks(links), "component-links")
    edges = few.union(few.select("b", "a")).toDF("id", "other")
    label = stored(edges.groupBy("id").agg(F.least(F.min("id"), F.min("other")).alias("component")), "component-labels")
    while True:
        # The smallest label next to each id, told to the id and to the id it points at.
        heard = edges.join(label.toDF("other", "_seen"), "other").groupBy("id").agg(F.min("_seen").alias("_seen")).join(label, "id")
        told = heard.select("id", "_seen").union(heard.select("component", "_seen")).groupBy("id").agg(F.min("_seen").alias("_seen"))
        lower = label.join(told, "id").select("id", F.least("component", "_seen").alias("component"), F.col("component").alias("_was"))
        jumped = lower.join(lower.select(F.col("id").alias("_target"), F.col("component").alias("_next")), F.col("component") == F.col("_target"))
        after = stored(jumped.select("id", F.least("component", "_next").alias("component"), "_was"), "component-labels")
        label = after.select("id", "component")
        if after.where("component < _was").isEmpty():
            return label
