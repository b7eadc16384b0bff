"""Word and word-shingle hashes of whole texts, computed on flat numpy arrays.

A word is a run of letters and digits after lower-casing; every character
outside ASCII counts as a letter, except spaces and punctuation marks. Texts
are worked through in pieces of at most ``PIECE_CHARS`` characters, cut at
white space, so that memory does not depend on the length of one text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

PIECE_CHARS = 1 << 20
SHINGLE_WORDS = 5
SIMILAR = 0.8

_WIDE_MARKS = re.compile("[\u0080-\u00a9\u00ab-\u00b4\u00b6-\u00b9\u00bb-\u00bf\u2000-\u206f\u3000-\u303f\uff00-\uff0f]")
_SPACE = re.compile(r"\s")
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_WORD_BYTES = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 to the 64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def pieces(text: str | None) -> Iterator[str]:
    """The text in pieces of about ``PIECE_CHARS`` characters that end at white space."""
    text = text or ""
    at = 0
    while len(text) - at > PIECE_CHARS:
        cut = _SPACE.search(text, at + PIECE_CHARS)
        if cut is None:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:]


def _hash_pieces(folded: list[str], heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode("utf-8", "surrogatepass") for t in folded]
    data = np.frombuffer(b" ".join([*raw, b""]), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = _WORD_BYTES[data]
    edges = np.flatnonzero(np.diff(inside))
    begin, end = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    shift = powers(_INVERSE, len(data))[begin]
    parts = [(sums[end] - sums[begin]) * shift]
    parts += [(sums[np.minimum(begin + n, end)] - sums[begin]) * shift + np.uint64(n) for n in heads]
    hashes = mix(np.column_stack(parts))
    ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.searchsorted(begin, ends)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words end.

    A null text has no words. The second array holds one end per text, so
    text ``i`` owns ``hashes[ends[i - 1]:ends[i]]``.
    """
    hashes, ends = word_and_head_hashes(texts, ())
    return hashes[:, 0], ends


def word_and_head_hashes(texts: list[str | None], heads: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, with one more column per entry of ``heads``:
    the hash of the word's first so many UTF-8 bytes."""
    hashes: list[np.ndarray] = []
    counts = np.zeros(len(texts), dtype=np.int64)
    held: list[str] = []
    owners: list[int] = []
    size = 0

    def flush() -> None:
        found, ends = _hash_pieces(held, heads)
        hashes.append(found)
        np.add.at(counts, owners, np.diff(ends, prepend=0))

    for i, text in enumerate(texts):
        for piece in pieces(text):
            folded = piece.lower()
            held.append(folded if folded.isascii() else _WIDE_MARKS.sub(" ", folded))
            owners.append(i)
            size += len(piece)
            if size >= PIECE_CHARS:
                flush()
                held, owners, size = [], [], 0
    if held:
        flush()
    return np.concatenate(hashes) if hashes else np.zeros((0, 1 + len(heads)), np.uint64), np.cumsum(counts)


def shingle_hashes(texts: list[str | None], n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of each text in order, and where each text's runs end.

    A text of fewer than ``n`` words, but at least one, has one shingle of all its words.
    """
    words, ends = word_hashes(texts)
    starts = np.concatenate(([0], ends[:-1])).astype(np.int64)
    total = len(words)
    # Index t + j runs past the end of the array only for runs that are dropped below.
    padded = np.concatenate((words, np.zeros(n, np.uint64)))
    run = np.zeros(total, dtype=np.uint64)
    for j in range(n):
        run = run * np.uint64(_BASE) + padded[j : j + total]
    lengths = ends - starts
    keep = np.zeros(total + 1, dtype=np.int32)
    np.add.at(keep, starts, 1)
    np.add.at(keep, starts + np.maximum(lengths - n + 1, 0), -1)
    keep = np.cumsum(keep[:-1]) > 0
    for i in np.flatnonzero((lengths > 0) & (lengths < n)):
        short = np.uint64(0)
        with np.errstate(over="ignore"):
            for w in words[starts[i] : ends[i]]:
                short = short * np.uint64(_BASE) + w
        run[starts[i]] = short
        keep[starts[i]] = True
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    return mix(run[keep]), np.cumsum(counts)
