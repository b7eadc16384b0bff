"""The language of each word by a linear-chain conditional random field (CRF).

A text may change its language on the way, so words are labelled one by one.
A word speaks for a language by its beginning and ending, its character pairs
and triples, and as a whole (the lexicon); learned transitions say how likely
the language changes between neighbours. The forward-backward algorithm turns
both into the chance of each language at each word. A text's language is the
one with the largest share of its words.

Words are runs of letters, upper and lower case alike, and count whole. A text
is one chain from its first word to its last. The texts of a batch are worked
through side by side; a text of more than ``BLOCK`` words is cut into blocks, and
the product of the steps inside each block carries the exact state across the cuts.

Texts that are null or have no letter get the language ``und`` and score 0.
Every row is labelled by its own text, so repeated rows get equal labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vicinity.llm.batches import add_columns

BLOCK = 512
TRAINING_CHAIN = 64
BUCKETS = 1 << 18
TEXTS_PER_LANGUAGE = 100
UNKNOWN = "und"
CHUNK_CHARS = 2_000_000
CACHED_WORDS = 1_000_000
_ODD = 0x9E3779B97F4A7C15
_WORD = re.compile(r"[^\W\d_]+")


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The feature buckets of all words one after the other, and the number of each word's features."""
    # A mark before and after the word makes n-grams at its ends differ from those inside.
    codes = np.frombuffer("".join(f"\x01{w}\x02" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.array([len(w) + 2 for w in words], dtype=np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    owner = np.repeat(np.arange(len(words)), sizes)

    def bucket(parts: list[np.ndarray], kind: int) -> np.ndarray:
        value = np.full(parts[0].shape, kind, dtype=np.uint64)
        for part in parts:
            value = (value ^ part) * np.uint64(_ODD)
            value ^= value >> np.uint64(29)
        return (value % np.uint64(BUCKETS)).astype(np.int32)

    def run(first: np.ndarray, size: int, step: int = 1) -> list[np.ndarray]:
        """The ``size`` characters from ``first`` on, zero beyond the word."""
        at = [first + i * step for i in range(size)]
        word = owner[first]
        return [np.where((a >= starts[word]) & (a < ends[word]), codes[np.clip(a, 0, len(codes) - 1)], 0) for a in at]

    places = np.arange(len(codes))
    left = ends[owner] - places
    whole = np.add.reduceat(codes * np.cumprod(np.full(sizes.max(initial=1), _ODD, np.uint64))[places - starts[owner]], starts) if words else codes
    kinds = [
        (owner[left > 1], bucket(run(places[left > 1], 2), 3)),
        (owner[left > 2], bucket(run(places[left > 2], 3), 4)),
        (np.arange(len(words)), bucket(run(starts + 1, 4), 5)),
        (np.arange(len(words)), bucket(run(ends - 2, 4, -1), 6)),
        (np.arange(len(words)), bucket([whole], 7)),
    ]
    word = np.concatenate([k[0] for k in kinds])
    order = np.argsort(word, kind="stable")
    return np.concatenate([k[1] for k in kinds])[order], np.bincount(word, minlength=len(words))


def word_scores(weights: np.ndarray, table: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Summed feature weights of each word, per language."""
    if not len(counts):
        return np.zeros((0, weights.shape[1]))
    starts = np.cumsum(counts) - counts
    return np.column_stack([np.add.reduceat(column[table], starts) for column in np.ascontiguousarray(weights.T)])


def chain_starts(counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where chains of at most ``size`` words start in the flat word array, and their lengths, for texts of ``counts`` words."""
    chains = -(-counts // size)
    first = np.repeat(np.cumsum(counts) - counts, chains)
    order = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    starts = first + order * size
    return starts, np.minimum(np.repeat(np.cumsum(counts), chains) - starts, size)


def borders(scores: np.ndarray, moves: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What texts of ``counts`` words know before and after each block of ``size`` words.

    The first array holds, per block, the chances that the words before it give to
    the languages of its first word; the second what the words after it say about its last word.
    """
    starts, lengths = chain_starts(counts, size)
    blocks = -(-counts // size)
    before, after = np.ones((2, len(starts), len(moves)))
    many = np.flatnonzero(np.repeat(blocks > 1, blocks))
    if not len(many):
        return before, after
    step = np.exp(moves - moves.max())
    product = np.zeros((len(many), len(moves), len(moves)))
    for t in range(size):
        live = np.flatnonzero(lengths[many] > t)
        at = starts[many[live]] + t
        emit = np.exp(scores[at] - scores[at].max(axis=1, keepdims=True))[:, None, :]
        grown = (product[live] @ step if t else np.eye(len(moves))) * emit
        product[live] = grown / grown.max(axis=(1, 2), keepdims=True)
    through = dict(zip(many.tolist(), product, strict=True))
    last = np.cumsum(blocks)
    for first, end in zip((last - blocks)[blocks > 1].tolist(), last[blocks > 1].tolist(), strict=True):
        for i in range(first + 1, end):
            state = before[i - 1] @ through[i - 1] @ step
            before[i] = state / state.sum()
        for i in range(end - 2, first - 1, -1):
            state = step @ (through[i + 1] @ after[i + 1])
            after[i] = state / state.sum()
    return before, after


def forward_backward(
    scores: np.ndarray, moves: np.ndarray, starts: np.ndarray, lengths: np.ndarray, before: np.ndarray | None = None, after: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each language at each word, and expected moves between languages summed over all neighbours in a chain.

    ``before`` and ``after`` hold what is known from outside about the first and last word of each chain.
    """
    order = np.argsort(-lengths, kind="stable")
    forward = np.exp(scores - scores.max(axis=1, keepdims=True))
    emit, backward = forward.copy(), np.ones_like(forward)
    if before is not None:
        forward[starts] *= before
    if after is not None:
        backward[starts + lengths - 1] = after
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(1, int(lengths.max(initial=0)) + 1), side="right")
    step = np.exp(moves - moves.max())
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ step
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    expected = np.zeros_like(moves)
    for t in range(len(active) - 1, 0, -1):
        at = starts[: active[t]] + t
        ahead = emit[at] * backward[at]
        back = ahead @ step.T
        joint = np.einsum("ni,nj,n->ij", forward[at - 1], ahead, 1 / (forward[at - 1] * back).sum(axis=1))
        expected += joint * step
        backward[at - 1] = back / back.sum(axis=1, keepdims=True)
    chances = forward * backward
    return chances / chances.sum(axis=1, keepdims=True), expected


@dataclass
class WordLanguages:
    """Feature weights per language, and the scores of moves between languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray
    _index: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: list[np.ndarray] = field(default_factory=list, repr=False)

    def _lookup(self, words: list[str]) -> np.ndarray:
        """The scores of the words; those of new words are computed and kept."""
        if len(self._index) > CACHED_WORDS:
            self._index.clear()
            self._scores.clear()
        new = [w for w in dict.fromkeys(words) if w not in self._index]
        if new:
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new)), strict=True))
            self._scores.append(word_scores(self.weights, *features(new)))
            self._scores[:] = [np.concatenate(self._scores)]
        return self._scores[0][np.fromiter(map(self._index.__getitem__, words), np.int64, len(words))] if words else np.zeros((0, len(self.languages)))

    def word_chances(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Chances of each language at each word of all texts, and the number of words per text."""
        counts = np.array([len(t) for t in texts], dtype=np.int64)
        scores = self._lookup([w for t in texts for w in t])
        outside = borders(scores, self.moves, counts, BLOCK)
        return forward_backward(scores, self.moves, *chain_starts(counts, BLOCK), *outside)[0], counts

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Per text, the share of its words in each language; zeros without words."""
        out = np.zeros((len(texts), len(self.languages)))
        for first, part in _chunks(texts):
            chances, counts = self.word_chances([words_of(t) for t in part])
            owner = np.repeat(np.arange(len(part)), counts)
            for j in range(len(self.languages)):
                out[first : first + len(part), j] = np.bincount(owner, weights=chances[:, j], minlength=len(part))
            out[first : first + len(part)] /= np.maximum(counts, 1)[:, None]
        return out


def words_of(text: str | None) -> list[str]:
    """The text's words in lower case. Signs that count as numbers, such as fractions, are no words."""
    return [w for w in _WORD.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= CHUNK_CHARS or i == len(texts) - 1:
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def _mixed(texts: list[list[str]], labels: list[int], seed: int) -> tuple[list[str], np.ndarray]:
    """The texts cut into runs of 8 to 64 words in random order, so that training chains change language."""
    random = np.random.Generator(np.random.PCG64(seed))
    runs = []
    for words, label in zip(texts, labels, strict=True):
        at = 0
        while at < len(words):
            size = int(random.integers(8, TRAINING_CHAIN + 1))
            runs.append((words[at : at + size], label))
            at += size
    order = random.permutation(len(runs))
    words = [w for i in order for w in runs[i][0]]
    return words, np.repeat([runs[i][1] for i in order], [len(runs[i][0]) for i in order]).astype(int)


def train(texts: list[list[str]], labels: list[str], steps: int = 40, l2: float = 1e-6, seed: int = 5) -> WordLanguages:
    """Fit on texts of known language by Adam on the likelihood of all chains."""
    languages = sorted(set(labels))
    words, truth = _mixed(texts, [languages.index(x) for x in labels], seed)
    model = WordLanguages(languages, np.zeros((BUCKETS, len(languages)), np.float32), np.zeros((len(languages),) * 2))
    if not words:
        return model
    distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
    at = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
    table, counts = features(list(distinct))
    used, column = np.unique(table, return_inverse=True)
    starts, lengths = chain_starts(np.array([len(words)]), TRAINING_CHAIN)
    inside = np.ones(len(words), dtype=bool)
    inside[starts] = False
    inside = np.flatnonzero(inside)
    seen_moves = np.zeros_like(model.moves)
    np.add.at(seen_moves, (truth[inside - 1], truth[inside]), 1)
    theta = [np.zeros((len(used), len(languages))), np.zeros_like(model.moves)]
    means = [np.zeros_like(t) for t in theta]
    squares = [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        chances, expected = forward_backward(word_scores(theta[0], column, counts)[at], theta[1], starts, lengths)
        chances[np.arange(len(words)), truth] -= 1
        slopes = []
        for j in range(len(languages)):
            per_word = np.bincount(at, weights=chances[:, j], minlength=len(distinct))
            slopes.append(np.bincount(column, weights=np.repeat(per_word, counts), minlength=len(used)))
        gradients = [np.column_stack(slopes) / len(words), (expected - seen_moves) / len(words)]
        for t, g, m, s in zip(theta, gradients, means, squares, strict=True):
            g = g + l2 * t
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            t -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    model.weights[used] = theta[0]
    model.moves = theta[1]
    return model


def fit(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> WordLanguages:
    """Fit on ``(doc_id, text, lang)`` rows: at most ``texts_per_language`` whole
    texts of each language, the same ones on every run."""
    known = labelled.where("lang is not null and text is not null")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("_rank", F.row_number().over(first))
    chosen = chosen.where(F.col("_rank") <= texts_per_language).select("doc_id", "lang")
    rows = known.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    return train([words_of(t) for t in rows.column("text").to_pylist()], rows.column("lang").to_pylist())


def label(documents: DataFrame, model: WordLanguages, text: str = "text") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, the share of words in that language."""

    def compute(texts: list[str | None]) -> dict[str, object]:
        if not model.languages:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        shares = model.shares(texts)
        best = shares.argmax(axis=1)
        score = shares.max(axis=1)
        return {
            "lang_pred": [model.languages[i] if s > 0 else UNKNOWN for i, s in zip(best, score, strict=True)],
            "score": np.clip(score, 0.0, 1.0),
        }

    return add_columns(documents, text, "lang_pred string, score double", compute)
