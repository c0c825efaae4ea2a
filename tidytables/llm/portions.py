"""Record batches of texts, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Rows whose texts, and all that is computed from them, a task holds at once.
ROWS = 500


def portions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, at most ``ROWS`` in each new batch.

    Spark hands over up to 10,000 rows at once.  Results for that many long texts,
    together with the texts themselves, are much larger than what Spark sent.
    """
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)
