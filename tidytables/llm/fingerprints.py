"""Document fingerprints by Order MinHash.

A text's k-mers of words are numbered by occurrence, so that repeats count.
Hashing deals them into bins; in each bin the few with the smallest hashes are
selected, put back into text order and hashed as a tuple.  Texts share a tuple
only where they share the same k-mers in the same order, so a fingerprint
follows edits and moves, not only which words occur.

Everything is one projection of Spark SQL functions over arrays: no shuffle, and
no group of documents meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a k-mer, bins of a fingerprint (a power of two up to 256), k-mers selected in a bin.
KMER_WORDS = 2
BINS = 64
SELECTED = 2

# A number holds a hash in its upper 40 bits and a word position in the lower 24.
POSITION_BITS = 24
POSITIONS = (1 << POSITION_BITS) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _hash_part(x: Column) -> Column:
    return F.shiftright(x, POSITION_BITS)


def _at(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~POSITIONS)).bitwiseOR(position)


def _numbers(n: Column) -> Column:
    """``0 .. n - 1``"""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _run_starts(values: Column, part: Callable[[Column], Column]) -> Column:
    """Places in a sorted array where ``part`` of the value is not that of the value before."""
    return F.filter(_numbers(F.size(values)), lambda i: (i == 0) | (part(F.get(values, i)) != part(F.get(values, i - 1))))


def _numbered(kmers: Column) -> Column:
    """Hashes of (k-mer, occurrence number) with their positions, from sorted k-mer hashes."""

    def repeated(x: Column, i: Column) -> Column:
        return (i > 0) & (_hash_part(F.get(kmers, i - 1)) == _hash_part(x))

    def again(x: Column, occurrence: Column) -> Column:
        return _at(F.xxhash64(_hash_part(x), occurrence), x.bitwiseAND(F.lit(POSITIONS)))

    def number(repeats: Column) -> Column:
        def runs(starts: Column) -> Column:
            def run(start: Column, r: Column) -> Column:
                length = F.coalesce(F.get(starts, r + 1), F.size(repeats)) - start
                return F.transform(F.slice(repeats, start + 1, length), lambda x, j: again(x, j + 1))

            return F.flatten(F.transform(starts, run))

        return _let(_run_starts(repeats, _hash_part), runs)

    # A first occurrence keeps the k-mer's own hash.
    return F.concat(F.filter(kmers, lambda x, i: ~repeated(x, i)), _let(F.filter(kmers, repeated), number))


def order_minhash(text: Column, k: int = KMER_WORDS, bins: int = BINS, selected: int = SELECTED) -> Column:
    """The fingerprint of a whole text: a word of six hexadecimal digits for every filled bin.

    Words are split at white space; a text of fewer than ``k`` words is one
    k-mer.  Null counts as empty.  Equal texts have equal fingerprints.
    Positions are told apart up to 16 million words.
    """
    shift = 64 - (bins - 1).bit_length()
    bin_of = lambda x: F.shiftrightunsigned(x, shift)

    def kmers(words: Column) -> Column:
        hashed = lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)])
        return F.transform(_numbers(F.greatest(F.size(words) - (k - 1), F.lit(1))), lambda i: _at(hashed(i), i.cast("long").bitwiseAND(F.lit(POSITIONS))))

    def smallest(numbered: Column) -> Column:
        return F.filter(numbered, lambda x, i: (i < selected) | (bin_of(F.get(numbered, i - selected)) != bin_of(x)))

    def signature(chosen: Column) -> Column:
        def entry(start: Column) -> Column:
            own = bin_of(F.get(chosen, start))
            members = F.filter(F.slice(chosen, start + 1, selected), lambda x: bin_of(x) == own)
            in_order = F.sort_array(F.transform(members, lambda x: F.struct(x.bitwiseAND(F.lit(POSITIONS)).alias("p"), _hash_part(x).alias("h"))))
            tuple_hash = F.xxhash64(F.transform(in_order, lambda x: x["h"]))
            return F.lpad(F.hex(own * 65536 + tuple_hash.bitwiseAND(F.lit(65535))), 6, "0")

        return F.array_join(F.transform(_run_starts(chosen, bin_of), entry), " ")

    words = F.split(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\v\f\r")), r"[ \t\n\x0B\f\r]+")
    sorted_kmers = _let(words, lambda w: F.sort_array(kmers(w)))
    numbered = _let(sorted_kmers, lambda s: F.sort_array(_numbered(s)))
    return _let(_let(numbered, smallest), signature)


def likeness(a: Column, b: Column) -> Column:
    """Share of bins, among those filled in either fingerprint, that agree (0 to 1); null if one is null."""
    bins = lambda entries: F.transform(entries, lambda e: F.substring(e, 1, 2))
    x, y = F.split(a, " "), F.split(b, " ")
    shared = F.size(F.array_intersect(x, y)) / F.size(F.array_union(bins(x), bins(y)))
    return F.when(a.isNotNull() & b.isNotNull(), shared)
