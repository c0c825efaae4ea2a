"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the vocabulary reports every piece that ends at
a position of the text.  One pass over the text relaxes the best score at each
position with these pieces, and the way back gives the encoding.  In a BPE
vocabulary a piece may only follow another if the merge order would leave both
standing side by side; exactly one way through the text then remains, the one
that merging would take.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from tidytables.llm.portions import portions

SPACE = "▁"

#: Words whose encoding, and piece pairs whose order, a task remembers.
REMEMBERED = 500_000
REMEMBERED_PAIRS = 1_000_000

LOW = float("-inf")


class Vocabulary:
    """Pieces with scores; ``byte_ids`` maps each byte to its piece, ``merges`` tells a BPE vocabulary."""

    def __init__(self, pieces: Sequence[str], scores: Sequence[float], byte_ids: dict[int, int], merges: bool):
        self.pieces, self.merges, self.byte_ids = list(pieces), merges, byte_ids
        own = set(byte_ids.values())
        self.scores = {p: s for i, (p, s) in enumerate(zip(pieces, scores)) if p and i not in own}
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(pieces):
            if p and i not in own:
                self.automaton.add_word(p, (len(p), i, scores[i]))
        self.automaton.make_automaton()
        self.characters = {c for p in self.scores for c in p}
        # A word can be encoded by itself if no piece goes on from text into a space.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.scores)
        back = {i: bytes([b]) for b, i in byte_ids.items()}
        self.raw = [back.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)]
        self.words: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.histories: dict[int, list[tuple[float, str, str]]] = {}

    @classmethod
    def from_model(cls, model: bytes) -> Vocabulary:
        """Read a SentencePiece model that leaves text as it is but for a space put first."""
        from sentencepiece import sentencepiece_model_pb2 as proto

        spec = proto.ModelProto.FromString(model)
        rules, kinds = spec.normalizer_spec, proto.ModelProto.SentencePiece
        plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
        if not plain or not spec.trainer_spec.byte_fallback or any(p.type == kinds.USER_DEFINED for p in spec.pieces):
            raise ValueError("only models without text normalization and with byte pieces are supported")
        byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        text = [p.piece if p.type in (kinds.NORMAL, kinds.BYTE) else "" for p in spec.pieces]
        return cls(text, [p.score for p in spec.pieces], byte_ids, spec.trainer_spec.model_type == spec.trainer_spec.BPE)

    def _merges(self, piece: int) -> list[tuple[float, str, str]]:
        """The merges that build a piece: score of each, and the first and last part before it.

        The list ends with the whole piece, or is empty if merging never makes it.
        """
        found = self.histories.get(piece)
        if found is None:
            parts, found = list(self.pieces[piece]), []
            while len(parts) > 1:
                open_pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not open_pairs:
                    break
                score, i = min(open_pairs)  # best score first, and from the left
                found.append((-score, parts[0], parts[-1]))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            found = [*found, (LOW, parts[0], parts[0])] if len(parts) == 1 else []
            self.histories[piece] = found
        return found

    def _stand(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side; ``left`` is -1 at the start."""
        before, after = self._merges(left) if left >= 0 else [(LOW, "", "")], self._merges(right)
        stand = bool(before and after)
        i = j = 0
        while stand:
            (x, _, end), (y, start, _) = before[i], after[j]
            across = self.scores.get(end + start, LOW) if end else LOW
            if across > x and across >= y:
                stand = False
            elif x == y == LOW:
                break
            elif x >= y:
                i += 1
            else:
                j += 1
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        self.pairs[left, right] = stand
        return stand

    def _best_path(self, text: str) -> list[int]:
        """The encoding of a text of known characters."""
        best = [0.0] + [LOW] * len(text)
        last = [-1] * (len(text) + 1)
        if self.merges:
            known = self.pairs.get
            for end, (size, piece, score) in self.automaton.iter(text):
                end += 1
                if best[end] == LOW:  # else the one piece that can end here is found
                    start = end - size
                    stand = known((last[start], piece))
                    if stand is None:
                        stand = self._stand(last[start], piece)
                    if stand and best[start] != LOW:
                        best[end], last[end] = best[start] + score, piece
        else:
            for end, (size, piece, score) in self.automaton.iter(text):
                score += best[end + 1 - size]
                if score > best[end + 1]:
                    best[end + 1], last[end + 1] = score, piece
        path, at = [], len(text)
        while at:
            if best[at] == LOW:  # a character that only occurs inside longer pieces
                return [i for c in text for i in self._bytes(c)]
            path.append(last[at])
            at -= len(self.pieces[last[at]])
        return path[::-1]

    def _bytes(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()]

    def _word(self, word: str) -> tuple[int, ...]:
        if self.characters.issuperset(word):
            return tuple(self._best_path(word))
        ids: list[int] = []
        start = 0
        for i, c in enumerate(word):
            if c not in self.characters:
                ids += self._best_path(word[start:i]) + self._bytes(c)
                start = i + 1
        return tuple(ids + self._best_path(word[start:]))

    def encode(self, text: str) -> list[int]:
        """Piece numbers of a whole text, none for an empty one."""
        if not text:
            return []
        text = SPACE + text.replace(" ", SPACE)
        ids: list[int] = []
        for word in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text) if self.by_word else [text]:
            found = self.words.get(word)
            if found is None:
                found = self._word(word)
                if len(word) < 64:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    self.words[word] = found
            ids += found
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text of piece numbers, without the space that encoding put first."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def _vocabulary(model: bytes) -> Vocabulary:
    """One vocabulary a Python worker: its later tasks go on with the words it remembers."""
    return Vocabulary.from_model(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every row of ``docs``.

    ``pieces`` (array of int) encodes the whole text; ``restored`` tells whether
    decoding gives the text back.  That fails only for texts that hold the
    vocabulary's own space mark, which decodes to a space.  A null text has null
    pieces, 0 of them, and counts as restored; an empty one has none.  Repeated
    rows and null ids come back as they are; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(model)
        for part in portions(batches):
            texts = part.column("text").to_pylist()
            ids = [None if t is None else vocabulary.encode(t) for t in texts]
            same = [t is None or vocabulary.decode(i) == t for t, i in zip(texts, ids)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array([len(i or ()) for i in ids], pa.int64()), pa.array(same)],
                ["doc_id", "pieces", "n_pieces", "restored"],
            )

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, pieces array<int>, n_pieces long, restored boolean")
