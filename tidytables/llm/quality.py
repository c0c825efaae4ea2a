"""Quality classifier: ordinal regression on graded ratings.

One set of weights over hashed text features gives a document a score; ordered
thresholds on the score give the chance of each grade or a better one
(cumulative logits).  From these follow the expected grade and the chance of
the best grade, by which documents are selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytables.llm.portions import portions

BUCKETS = 1 << 20

#: Labelled documents that a fit uses at most, about; more are thinned out by a hash of their id.
SAMPLE = 6_000
#: Documents of the sample that must share a feature for it to get a weight.
COMMON = 6

#: Chance of the best grade from which on a document is selected.
SELECTED = 0.5

LETTERS = re.compile(r"[^\W\d_]+")
MARKS = re.compile(r"[^\w\s]{2,}|[^\w\s,.;:'\"()-]")


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text.

    Words in lower case, runs of marks, the share of capitals and of marks in
    tenths, and the share of repeated words in tenths.
    """
    text = text or ""
    words = LETTERS.findall(text)
    lower = {w.lower() for w in words}
    marks = MARKS.findall(text)
    size = max(1, len(words))
    shape = [
        f"\x00capitals {10 * sum(map(str.isupper, words)) // size}",
        f"\x00marks {min(10, 10 * len(marks) // size)}",
        f"\x00repeats {10 * (size - len(lower)) // size if size > 20 else -1}",
        f"\x00empty {not words}",
    ]
    names = [*lower, *{"\x00" + m[:4] for m in marks}, *shape]
    return np.unique(np.fromiter((zlib.crc32(n.encode()) % BUCKETS for n in names), np.int64, len(names)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the features that have one, and a threshold below each grade but the lowest."""

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: list[str | None]) -> np.ndarray:
        """Chance of reaching each grade from 1 on: a row a text, a column a grade."""
        dense = np.zeros(BUCKETS)
        dense[self.buckets] = self.weights
        scores = np.array([dense[features(t)].sum() for t in texts])
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, l2: float = 0.02, steps: int = 300) -> OrdinalModel:
    """Fit cumulative logits to feature lists with grades 0, 1, 2, ... by accelerated gradient steps."""
    counts = np.bincount(np.concatenate(rows), minlength=BUCKETS) if rows else np.zeros(BUCKETS, int)
    buckets = np.flatnonzero((counts >= COMMON) & (counts < len(rows)))
    place = np.full(BUCKETS, -1)
    place[buckets] = np.arange(len(buckets))
    column = place[np.concatenate(rows)]
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[column >= 0]
    column = column[column >= 0]
    top = int(grades.max())
    reached = grades[:, None] >= np.arange(1, top + 1)[None, :]
    share = np.clip(reached.mean(0), 1e-3, 1 - 1e-3)
    thresholds = np.log((1 - share) / share)
    weights = np.zeros(len(buckets))
    # Adam keeps rare and common features moving at the same pace.
    value = np.concatenate([weights, thresholds])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        weights, thresholds = value[: len(buckets)], value[len(buckets) :]
        scores = np.bincount(row, weights[column], len(rows))
        error = 1 / (1 + np.exp(np.clip(thresholds[None, :] - scores[:, None], -50, 50))) - reached
        slope = np.bincount(column, error.sum(1)[row], len(buckets)) + l2 * len(rows) ** 0.5 * weights
        slope = np.concatenate([slope, -error.sum(0)]) / len(rows)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        value = value - 0.05 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return OrdinalModel(buckets, value[: len(buckets)], np.sort(value[len(buckets) :]))


def train(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit a model to the texts of ``docs`` rated in ``ratings`` (``doc_id, grade``).

    At most about ``sample`` rated documents are used, chosen by a hash of their
    id.  Rows with a null id or grade are left out; repeated rows count again.
    Without ratings, or with one grade only, every document gets that grade.
    """
    rated = ratings.where("doc_id is not null and grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grade": batch["grade"], "found": [features(t).astype(np.int32) for t in batch["text"]]})

    # Bounded by ``sample``, whatever the size of the corpus.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("grade", "text").mapInPandas(listed, "grade int, found array<int>").toPandas()
    grades = rows["grade"].to_numpy(np.int64)
    if not len(grades) or grades.max() == grades.min():
        top = int(grades.max()) if len(grades) else 1
        return OrdinalModel(np.array([], np.int64), np.array([]), np.full(max(1, top), -50.0))
    return fit_ordinal([np.asarray(f, np.int64) for f in rows["found"]], grades)


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``p_best``, the chance of the highest grade (doubles).

    Whole texts are read; a null text counts as empty.  Repeated rows and nulls
    elsewhere are kept; columns of those two names are overwritten.
    """
    new = ("expected_grade", "p_best")
    kept = [c for c in docs.columns if c not in new]
    schema = docs.select(*kept).schema.add(new[0], "double").add(new[1], "double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            tails = model.tails(batch.column("text").to_pylist())
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])], [*kept, *new])

    return docs.select(*kept).mapInArrow(score, schema)


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from yes-or-no labels: 0 toxic, 1 of low quality, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2).alias("grade"))
