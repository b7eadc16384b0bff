"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

The automaton holds all pieces of the model. One pass over a text reports, at
each position, every piece that ends there; each such piece relaxes the best
segmentation up to that position (Viterbi).

* A unigram model ranks segmentations by the sum of piece scores.
* A byte-pair model ranks merges. Its result is the one segmentation in which
  every pair of neighbours is what merging gives for these two pieces alone, so
  a piece is accepted if it fits the last piece before it. The automaton's trie gives
  the longest piece at a place, which is tried first, so that most pieces are never looked at.

Both give the ids that the SentencePiece library gives. No piece of a usual
model goes on past a space or holds a line break, so texts are encoded word by
word, and each task keeps the ids of words it has seen. A null text counts as empty.
"""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vicinity.llm.batches import add_columns

SPACE = "▁"
UNIGRAM = 1
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: A worker holds the ids of this many words, about 40 MB.
CACHED = 150_000
#: A worker remembers up to this many pairs of neighbours in a table of 16 MB; a new pair may take an old one's place.
PAIRS = 1 << 21
LONGEST_CACHED = 100
#: How far below the lowest piece score the library puts an unknown character.
UNKNOWN_PENALTY = 10.0


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield number, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """A SentencePiece model file's content, ready to encode and decode."""

    content: bytes

    def __getstate__(self) -> dict:
        return {"content": self.content}

    def __post_init__(self) -> None:
        self.__setstate__({"content": self.content})

    def __setstate__(self, state: dict) -> None:
        self.content = state["content"]
        self.pieces: list[str] = []
        self.scores: list[float] = []
        self.kinds: list[int] = []
        trainer: dict[int, int | bytes] = {}
        rules: dict[int, int | bytes] = {}
        for number, value in _fields(self.content):
            if number == 1:
                piece = dict(_fields(value))
                self.pieces.append(piece.get(1, b"").decode())
                self.scores.append(struct.unpack("<f", piece.get(2, bytes(4)))[0])
                self.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                rules = dict(_fields(value))
        self.unigram = trainer.get(3, UNIGRAM) == UNIGRAM
        self.prefix = bool(rules.get(3, 1))
        if rules.get(2) or rules.get(4, 1) or not rules.get(5, 1) or USER_DEFINED in self.kinds:
            raise ValueError("only models that keep the text as it is are supported")
        self.unknown = self.kinds.index(UNKNOWN)
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == BYTE}
        self.ids = {p: i for i, p in enumerate(self.pieces) if self.kinds[i] == NORMAL}
        self.seen: dict[str, list[int]] = {}
        self.fits = array("q", bytes(8 * PAIRS))
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.shorter: dict[int, int] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            automaton.add_word(piece, (len(piece), i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _words(self) -> re.Pattern | None:
        """Matches the parts of a text that no piece goes across, if there are such."""
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            return None
        return re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def _merged(self, text: str, left: int = 1) -> list[str]:
        """Byte-pair merging: join the pair with the best score, the leftmost first, until none or only ``left`` parts are left."""
        parts = list(text)
        while True:
            if len(parts) <= left:
                return parts
            options = [(-self.scores[self.ids[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.ids]
            if not options:
                return parts
            at = min(options)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    @cached_property
    def _turns(self) -> list[int]:
        """When merging makes each piece: the order of its score, or -1 for a single character."""
        order = np.unique(-np.array(self.scores), return_inverse=True)[1].tolist()
        return [-1 if len(piece) == 1 else turn for piece, turn in zip(self.pieces, order, strict=True)]

    def _halves(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that merging joins last to make a piece; None if it never makes it."""
        if piece not in self.halves:
            text = self.pieces[piece]
            parts = self._merged(text, 2)
            made = len(parts) == 2 and all(part in self.ids for part in parts)
            self.halves[piece] = (self.ids[parts[0]], self.ids[parts[1]]) if made else None
        return self.halves[piece]

    def _apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two pieces gives these two pieces.

        Merges are undone from the last to the first. The pieces that then meet at the
        border must not make a piece whose turn came before the merge just undone.
        """
        turns, pieces, ids = self._turns, self.pieces, self.ids
        before = len(pieces)
        while True:
            joined = ids.get(pieces[left] + pieces[right])
            if joined is not None and turns[joined] < before:
                return False
            if turns[left] > turns[right]:
                halves, before = self._halves(left), turns[left]
                if halves is None:
                    return False
                left = halves[1]
            elif turns[right] >= 0:
                # In the same turn, the border is further left and so comes first.
                halves, before = self._halves(right), turns[right] + 1
                if halves is None:
                    return False
                right = halves[0]
            else:
                return True

    def _fit(self, left: int, right: int) -> int:
        """1 if merging the text of two pieces gives these two pieces, else 0."""
        pair = (left << 32 | right) + 1 << 1
        place = (left * 40_503 + right) % PAIRS
        known = self.fits[place]
        if known & -2 != pair:
            known = self.fits[place] = pair | self._apart(left, right)
        return known & 1

    def _longest(self, text: str) -> int:
        """The longest piece that ``text`` begins with, or -1."""
        for length in range(self.automaton.longest_prefix(text), 0, -1):
            piece = self.ids.get(text[:length])
            if piece is not None:
                return piece
        return -1

    def _fitting(self, word: str) -> list[int] | None:
        """Pieces that each fit the one before, longer ones tried first; None if a character is no piece."""
        pieces, shorter = self.pieces, self.shorter
        out: list[int] = []
        dead: set[int] = set()
        at, size = 0, len(word)
        piece = self._longest(word)
        while piece >= 0:
            end = at + len(pieces[piece])
            if end not in dead and (not out or self._fit(out[-1], piece)):
                out.append(piece)
                if end == size:
                    return out
                at = end
                piece = self._longest(word[at:])
                continue
            if piece not in shorter:
                shorter[piece] = self._longest(pieces[piece][:-1])
            piece = shorter[piece]
            if piece < 0 and out:
                # Nothing goes on from here, so the piece before must be a shorter one.
                dead.add(at)
                piece = out.pop()
                at -= len(pieces[piece])
        return None

    def _segment(self, word: str) -> list[int]:
        """Piece ids of a part of a text; -1 for each character that is no piece."""
        if not self.unigram and (found := self._fitting(word)) is not None:
            return found
        size = len(word)
        last, begin = [-1] * (size + 1), list(range(-1, size))
        if self.unigram:
            lowest = min(self.scores[i] for i in self.ids.values()) - UNKNOWN_PENALTY
            best = [0.0] + [-np.inf] * size
            ends: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
            for end, match in self.automaton.iter(word):
                ends[end + 1].append(match)
            for end in range(1, size + 1):
                if not any(length == 1 for length, _ in ends[end]):
                    best[end] = best[end - 1] + lowest
                for length, i in ends[end]:
                    score = best[end - length] + self.scores[i]
                    if score > best[end]:
                        best[end], last[end], begin[end] = score, i, end - length
        else:
            for end, (length, i) in self.automaton.iter(word):
                start = end + 1 - length
                # Merging never joins across a character that is no piece.
                if last[end + 1] < 0 and (last[start] < 0 or self._fit(last[start], i)):
                    last[end + 1], begin[end + 1] = i, start
        out, at = [], size
        while at > 0:
            out.append(last[at])
            at = begin[at]
        return out[::-1]

    def _encode_part(self, word: str) -> list[int]:
        ids = self._segment(word)
        if -1 not in ids:
            return ids
        out: list[int] = []
        at = 0
        for i in ids:
            if i >= 0:
                out.append(i)
                at += len(self.pieces[i])
                continue
            if self.bytes:
                out.extend(self.bytes[b] for b in word[at].encode("utf-8", "replace"))
            elif not out or out[-1] != self.unknown:  # a run of unknown characters is one piece
                out.append(self.unknown)
            at += 1
        return out

    def encode(self, text: str | None) -> list[int]:
        """The ids of a whole text."""
        if not text:
            return []
        text = (SPACE if self.prefix else "") + text.replace(" ", SPACE)
        if self._words is None or not self.bytes:
            return self._encode_part(text)
        out: list[int] = []
        seen = self.seen
        for word in self._words.findall(text):
            ids = seen.get(word)
            if ids is None:
                if len(seen) >= CACHED:
                    seen.clear()
                ids = self._encode_part(word)
                if len(word) <= LONGEST_CACHED:
                    seen[word] = ids
            out += ids
        return out

    @cached_property
    def _spelled(self) -> list[bytes]:
        special = {CONTROL: b"", UNKNOWN: " ⁇ ".encode()}
        values = {i: bytes([b]) for b, i in self.bytes.items()}
        return [
            values.get(i) or special.get(kind, p.replace(SPACE, " ").encode())
            for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True))
        ]

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` spell."""
        text = b"".join(map(self._spelled.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def load_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        return PieceModel(file.read())


_MODELS: dict[bytes, PieceModel] = {}


def _shared(model: PieceModel) -> PieceModel:
    """The worker's one copy of a model, so that tasks in a row share its words."""
    return _MODELS.setdefault(model.content, model)


def encode(documents: DataFrame, model: PieceModel, text: str = "text", *, decoded: bool = False) -> DataFrame:
    """``documents`` with ``token_ids`` and ``n_tokens`` of each whole text.

    With ``decoded``, also the text that the ids spell, decoded by the same worker.
    """

    def compute(texts: list[str | None]) -> dict[str, object]:
        held = _shared(model)
        offsets, ids = np.zeros(len(texts) + 1, dtype=np.int32), []
        for i, value in enumerate(texts):
            found = np.array(held.encode(value), dtype=np.int32)
            offsets[i + 1] = offsets[i] + len(found)
            ids.append(found)
        flat = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        found = {"token_ids": pa.ListArray.from_arrays(pa.array(offsets), flat), "n_tokens": np.diff(offsets)}
        return found | ({"decoded": pa.array([held.decode(part.tolist()) for part in ids], pa.string())} if decoded else {})

    return add_columns(documents, text, "token_ids array<int>, n_tokens int" + ", decoded string" * decoded, compute)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` spell (null for null ids)."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("string")
    def spell(ids: pa.Array) -> pa.Array:
        held = _shared(model)
        return pa.array([None if row is None else held.decode(row) for row in ids.to_pylist()], pa.string())

    return encoded.withColumn("decoded", spell("token_ids"))
