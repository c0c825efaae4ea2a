"""Token counts under a byte-level BPE vocabulary, without building the tokens.

Texts are cut into pre-tokens; the distinct ones of a batch are merged
together.  They lie end to end in one array of symbols.  In every round each
pre-token applies its lowest-ranked pair, all at the same time, until none has
a pair left; the symbols that remain are its tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space other than the blank and the line break.
OTHER_SPACE = "\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

#: Pieces of text whose counts a task remembers between batches.
REMEMBERED = 600_000


class ByteBpe:
    """Merge ranks of a ``tokenizer.json`` file as arrays, and counts by them."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        self.size = len(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Printable bytes stand for themselves, the others for code points from 256 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letter = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in own)}
        self.byte_ids = np.array([vocabulary[letter[b]] for b in range(256)], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.split = regex.compile(PRE_TOKENS)
        self.split_special = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.spaced = re.compile(r"[ \n]*[^ \n]+|[ \n]+").findall
        self.known: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of merges where it has none."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], len(self.keys))

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of every pre-token; each holds a byte at least."""
        none = len(self.keys)
        counts = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), counts)
        # rank[i] is that of the pair (i, i + 1); a word's last symbol starts no pair.
        rank = np.full(len(symbols), none, np.int64)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            lowest = np.minimum.reduceat(rank, first)
            lowest = np.repeat(lowest, np.diff(np.append(first, len(symbols))))
            at = np.flatnonzero((rank == lowest) & (rank < none))
            # In a run such as "aaa" pairs overlap: from the left, every other one merges.
            run = np.concatenate([[True], np.diff(at) > 1])[: len(at)]
            start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            rank[at] = np.where(owner[at] == owner[np.minimum(at + 2, len(owner) - 1)], 0, none)
            rank[at[at + 2 >= len(owner)]] = none
            stay = lowest < none  # the others have no pair left
            stay[at + 1] = False
            moved = np.cumsum(stay) - 1
            symbols, owner, rank, at = symbols[stay], owner[stay], rank[stay], moved[at]
            # Only pairs that hold a new symbol have a new rank.
            before = at[at > 0] - 1
            stale = np.concatenate([at[rank[at] < none], before[rank[before] < none], before[(owner[before] == owner[before + 1]) & (rank[before] == none)]])
            rank[stale] = self._rank(symbols[stale], symbols[stale + 1])
        return counts

    def _pieces(self, text: str) -> list[str]:
        """A text in parts that hold whole pre-tokens, long enough to be found again."""
        if any(c in text for c in OTHER_SPACE):
            return self.split.findall(text)
        # No pre-token goes on from a letter or mark into white space.
        return self.spaced(text)

    def _remember(self, pieces: list[str]) -> None:
        """Count the tokens of pieces not seen before."""
        # One run of the pattern splits all pieces that a line break can separate.
        plain = [p for p in pieces if "\n" not in p and p[:2] != "  " and not p.isspace()]
        others = list(set(pieces).difference(plain))
        words = self.split.findall("\n".join(plain)) if plain else []
        ends = [i for i, w in enumerate(words) if w == "\n"] + [len(words)] * bool(plain)
        for p in others:
            words += self.split.findall(p)
            ends.append(len(words))
        counts = self.merge([w.encode() for w in words])
        counts[ends[: max(0, len(plain) - 1)]] = 0  # the separators
        totals = np.concatenate([[0], np.cumsum(counts)])[[0, *ends]]
        self.known.update(zip(plain + others, np.diff(totals).tolist()))

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of every text; special strings in a text are one token each."""
        pieces, extra = [], []
        for text in texts:
            parts = self.split_special.split(text) if self.split_special else [text]
            pieces.append([p for part in parts for p in self._pieces(part)] if len(parts) > 1 else self._pieces(text))
            extra.append(len(parts) - 1)
        distinct = set().union(*pieces)
        fresh = distinct.difference(self.known)
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known.clear()
            fresh = distinct
        self._remember(list(fresh))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(extra, pieces)]


def batches(texts: list[str], most: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of together about ``most`` characters; a longer text comes alone."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t) > most:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t)
    if part:
        yield part


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``tokenizer_json`` is the content of a byte-level BPE ``tokenizer.json``.
    No begin, end or padding tokens are counted.  A null text counts as empty:
    no bytes, no tokens.  One row comes back for every row of ``docs``, repeated
    ones included; columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer_json)
        for batch in rows:
            texts = batch.column("text").to_pylist()
            n = [c for part in batches(texts) for c in bpe.count(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
