"""Spelling variants: rare words that are one letter away from a frequent one.

Words are near each other if one inserted, deleted or replaced letter turns one into
the other.  Of every such pair one word can make the other by leaving out a letter or
by putting a letter in place of a greater one, so only those edits are generated.

* A blocked Bloom filter says which of them can be words at all.  It is cut by word
  length, so that an edit is looked up among words of its own length, and every lookup
  stays within one block of 512 bits.
* Edits that the filter lets pass are shuffled and joined to the vocabulary, which
  removes the false ones.

The filter is broadcast.  A vocabulary whose filter would exceed ``FILTER_BYTES`` is
looked up in several passes, each with a part of the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytables.session import stored

RUN = "[A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FILTER_BYTES = 64 << 20
BLOCK_BYTES = 64
BITS_PER_WORD = 16
BITS_SET = 6
#: Edits looked up at once in a task.
AT_ONCE = 1_000_000

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only."""
    return F.when(F.octet_length(c) == F.length(c), F.lower(c)).otherwise(F.translate(c, UPPER, LOWER))


def vocabulary(words: DataFrame, least_length: int = 5, least_n: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words that are long and frequent enough."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_n)


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as a matrix, a letter in each column."""
    return np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(max(n - 1, 0), BASE))]).astype(np.uint64)[:n]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


class Blocks:
    """Which block and which bits of the filter stand for a word, by its length."""

    def __init__(self, counts: dict[int, int]):
        self.start, self.size, at = {}, {}, 0
        for length, n in sorted(counts.items()):
            self.start[length], self.size[length] = at, -(-n * BITS_PER_WORD // (8 * BLOCK_BYTES))
            at += self.size[length]
        self.total = at

    def block(self, sums: np.ndarray, length: int) -> np.ndarray:
        return (_mixed(sums) % np.uint64(self.size[length])).astype(np.int64) + self.start[length]

    @staticmethod
    def bit(sums: np.ndarray, i: int) -> np.ndarray:
        return (_mixed(sums * INVERSE) >> np.uint64(9 * i)) & np.uint64(511)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        yield int(length), np.flatnonzero(lengths == length)


def _filter_rows(words: DataFrame, blocks: Blocks) -> DataFrame:
    """The filter's blocks: 512 bits each, as eight numbers."""
    names = [f"m{i}" for i in range(8)]

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            for length, at in _by_length(found):
                letters = code_points([found[i] for i in at])
                sums = (letters * _powers(length)).sum(1, dtype=np.uint64)
                masks = np.zeros((len(at), 8), np.uint64)
                for i in range(BITS_SET):
                    bit = Blocks.bit(sums, i)
                    masks[np.arange(len(at)), (bit >> np.uint64(6)).astype(np.int64)] |= np.uint64(1) << (bit & np.uint64(63))
                columns = [pa.array(c) for c in np.ascontiguousarray(masks.view(np.int64).T)]
                yield pa.RecordBatch.from_arrays([pa.array(blocks.block(sums, length)), *columns], ["block", *names])

    rows = words.select("word").mapInArrow(bits, "block long, " + ", ".join(f"{n} long" for n in names))
    return rows.groupBy("block").agg(*[F.bit_or(n).alias(n) for n in names])


def edits(letters: np.ndarray, alphabet: np.ndarray, same_length: bool) -> Iterator[tuple[np.ndarray, int, int]]:
    """Hash sums of the words' edits: for each place, without its letter and with each smaller one.

    Yields the sums, the place, and the new letter or -1; with a letter, words that have
    no greater one there are to be left out.
    """
    length = letters.shape[1]
    powers = _powers(length)
    terms = letters * powers
    whole = terms.sum(1, dtype=np.uint64)
    before = np.zeros(len(letters), np.uint64)
    for i in range(length):
        after = whole - before - terms[:, i]
        yield before + after * INVERSE, i, -1
        if same_length:
            for letter in alphabet:
                yield before + after + letter * powers[i], i, int(letter)
        before = before + terms[:, i]


def _passing(words: DataFrame, blocks: Blocks, bits, first: int, alphabet: np.ndarray, counts: dict[int, int]) -> DataFrame:
    """Edits of all words that the filter's blocks from ``first`` on let pass: ``word, n, edit``."""

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = bits.value

        def passing(sums: np.ndarray, length: int) -> np.ndarray:
            block = blocks.block(sums, length) - first
            kept = np.flatnonzero((block >= 0) & (block < len(table)))
            for i in range(BITS_SET):
                bit = Blocks.bit(sums[kept], i)
                kept = kept[(table[block[kept], (bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1]
            return kept

        for batch in batches:
            found, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, of_length in _by_length(found):
                step = max(1, AT_ONCE // 64)
                for at in (of_length[i : i + step] for i in range(0, len(of_length), step)):
                    letters = code_points([found[i] for i in at])
                    out_at, out_edit = [], []
                    for sums, place, letter in edits(letters, alphabet, counts[length] > 1):
                        target = length - (letter < 0)
                        if target not in blocks.size:
                            continue
                        able = np.arange(len(at)) if letter < 0 else np.flatnonzero(letters[:, place] > letter)
                        for i in at[able[passing(sums[able], target)]]:
                            word = found[i]
                            out_at.append(i)
                            out_edit.append(word[:place] + (chr(letter) if letter >= 0 else "") + word[place + 1 :])
                    columns = [pa.array([found[i] for i in out_at], pa.string()), pa.array(n[out_at] if out_at else [], pa.int64()), pa.array(out_edit, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "n", "edit"])

    return words.mapInArrow(probed, "word string, n long, edit string")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, both ways: ``word, n, near, near_n``."""
    spark = words.sparkSession
    # One row for each length that occurs, and one for each letter.
    counts = {r["l"]: r["c"] for r in words.groupBy(F.length("word").alias("l")).agg(F.count(F.lit(1)).alias("c")).collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("x")).where("x != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r["x"]) for r in letters), np.uint64)
    blocks = Blocks(counts)
    rows, per_pass = _filter_rows(words, blocks), FILTER_BYTES // BLOCK_BYTES
    if blocks.total > per_pass:
        rows = stored(rows, "word-filter")
    pairs = spark.createDataFrame([], "word string, n long, edit string")
    for first in range(0, blocks.total, per_pass):
        part = rows.where(F.col("block").between(first, first + per_pass - 1)).toPandas()
        bits = np.zeros((min(per_pass, blocks.total - first), 8), np.uint64)
        bits[part["block"].to_numpy() - first] = part.drop(columns="block").to_numpy().view(np.uint64)
        pairs = pairs.union(_passing(words, blocks, spark.sparkContext.broadcast(bits), first, alphabet, counts))
    # A word with a run of equal letters makes the same edit at several places.
    real = pairs.distinct().join(words.toDF("edit", "edit_n"), "edit").select("word", "n", F.col("edit").alias("near"), F.col("edit_n").alias("near_n"))
    real = stored(real, "near-words")
    return real.union(real.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links from each ``word`` to its ``form`` end.  Links have no circles.

    Every link jumps on to its target's target, so rounds grow with the logarithm of the
    longest chain.
    """
    at = stored(forms.toDF("word", "root"), "word-roots")
    while True:
        onward = at.toDF("root", "_next")
        jumped = at.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved"))
        jumped = stored(jumped, "word-roots")
        at = jumped.select("word", "root")
        if jumped.where("_moved").isEmpty():
            return at


def spelling_variants(words: DataFrame, factor: int = 2) -> DataFrame:
    """Each word with the form it is a variant of: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct words and their numbers ``n``.  A word's form is its most
    frequent near word (ties: the smaller one), if that is at least ``factor`` times as
    frequent, else null.  ``root`` follows forms to the last.  Words without near ones
    have an ``n_near`` of 0; an empty vocabulary gives no rows, and null words are left out.
    """
    words = stored(words.where("word != ''").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("_best"))
    formed = F.when(-F.col("_best.n") >= factor * F.col("n"), F.col("_best"))
    found = words.join(near, "word", "left").withColumn("_form", formed)
    found = stored(found.select("word", F.col("_form.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-F.col("_form.n")).alias("form_n")), "word-forms")
    ends = roots(found.where("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
