"""The text operators against brute-force versions on small rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import string

import numpy as np
import pytest

from vicinity.llm import containment, fuzzy_lines, ngram_join, pieces, severity, suffix_index, token_counts, word_languages
from vicinity.sources.storage import shared_dir

SCHEMA = "doc_id bigint, text string, lang string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("n", "rel", "st", "ba", "dor", "vi", "pex", "")]
ODD = [None, "", " ", "\n\n", "one", "é — ß", "a" * 3000]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n)]


def rows_of(texts: list[str | None]) -> list[tuple]:
    return [(i, t, "x") for i, t in enumerate(texts)]


def edited_copies(seed: int) -> list[str | None]:
    """Texts with exact copies, copies with some words changed, and odd ones."""
    rng = random.Random(seed)
    texts: list[str | None] = list(ODD) + ["one"]
    for _ in range(12):
        words = sentence(rng, rng.randrange(6, 160))
        for changes in (0, 0, 1, 2, 6, 20):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    return texts


def word_runs(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def smallest_linked(n: int, links: set[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for _ in range(n):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_duplicates_match_all_pairs(spark):
    texts = edited_copies(1)
    sets = [word_runs(t) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]]
    links = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    root = smallest_linked(len(texts), links)
    documents = spark.createDataFrame(rows_of(texts) + [(3, texts[3], "x"), (None, "no id", "x")], SCHEMA)
    found = {r.doc_id: r for r in ngram_join.near_duplicates(documents).collect()}
    assert {i: r.class_id for i, r in found.items()} == dict(enumerate(root))
    different = {i: {texts[a + b - i] for a, b in links if i in (a, b)} - {texts[i]} for i in found}
    assert {i: r.n_links for i, r in found.items()} == {i: len(d) for i, d in different.items()}
    kept = {r.doc_id for r in ngram_join.one_per_class(documents).collect()}
    assert kept == {i for i in range(len(texts)) if root[i] == i} | {None}


def test_pairs_of_exactly_the_threshold_are_linked():
    for n in range(1, 400):
        larger = np.arange(5 * n, dtype=np.uint64)
        assert ngram_join._links([larger[: 4 * n]], [larger], 0.8).all()
        assert not ngram_join._links([larger[: 4 * n - 1]], [larger], 0.8).any()


def test_blocks_of_a_large_group_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", 5)
    rng = random.Random(4)
    words = sentence(rng, 200)
    texts = [" ".join([*words[:i], f"w{i}", *words[i:]]) for i in range(0, 200, 8)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, len(texts) - 1)}


def test_contained_items_match_exact_containment(spark):
    rng = random.Random(2)
    items: list[str | None] = [" ".join(sentence(rng, n)) for n in (3, 5, 9, 20, 45, 70, 150)] + [None, "", "..."]
    texts: list[str | None] = list(ODD)
    for item in items[:7]:
        for around in (0, 40, 3000):
            texts.append(" ".join([*sentence(rng, around), str(item), *sentence(rng, around)]))
        texts.append(" ".join([*sentence(rng, 30), *str(item).split()[::2]]))
    expected = set()
    for i, item in enumerate(items):
        wanted = word_runs(item)
        expected |= {(d, i) for d, t in enumerate(texts) if wanted and len(wanted & word_runs(t)) >= 0.8 * len(wanted)}
    documents = spark.createDataFrame(rows_of(texts), SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = containment.contained_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = {r.doc_id for r in containment.without_items(documents, benchmark).collect()}
    assert clean == set(range(len(texts))) - {d for d, _ in expected}
    assert containment.contained_items(documents, benchmark.limit(0)).count() == 0


def test_similar_lines_are_kept_once(spark):
    rng = random.Random(3)
    lines = [" ".join(sentence(rng, 30)) for _ in range(8)]
    near = [line.replace(line.split()[4], "other", 1) for line in lines]
    texts = ["\n".join(lines[:4]), "\n".join([*near[:4], lines[5], "", lines[5]]), lines[0], None, "", "short\nshort"]
    columns = "doc_id bigint, text string, lines_removed string"
    documents = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], columns)
    found = {r.doc_id: r for r in fuzzy_lines.without_repeated_lines(documents).collect()}
    assert [found[i].text for i in range(6)] == [texts[0], lines[5] + "\n", "", None, "", "short"]
    assert [found[i].lines_removed for i in range(6)] == [0, 5, 1, 0, 0, 1]
    assert fuzzy_lines.without_repeated_lines(documents.limit(0)).count() == 0


def test_texts_are_not_stored_to_find_similar_lines(spark):
    def stored_bytes() -> int:
        return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(folder) for name in names)

    folder = shared_dir(spark).removeprefix("file:")
    rng = random.Random(4)
    texts = ["\n".join("".join(rng.choices(string.ascii_letters + " ", k=2000)) for _ in range(10)) for _ in range(20)]
    before = stored_bytes()
    found = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows_of([*texts, texts[0]]), SCHEMA)).collect()
    assert {r.doc_id: r.lines_removed for r in found if r.lines_removed} == {len(texts): 10}
    assert stored_bytes() - before < sum(map(len, texts)) / 4


def test_documents_stay_in_place_when_many_lines_are_cut(spark):
    texts = ["\n".join(["again and again"] * 1_000_100), "another line"]
    cut = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows_of(texts), SCHEMA))
    assert {r.doc_id: (r.text, r.lines_removed) for r in cut.collect()} == {0: ("again and again", 1_000_099), 1: ("another line", 0)}
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_variants_of_a_very_common_line_go_however_many_there_are(spark, monkeypatch):
    """Each variant is similar to the common line only, not to the other variants."""
    monkeypatch.setattr(ngram_join, "BLOCK_MEMBERS", 40)
    rng = random.Random(8)
    words = sentence(rng, 14)
    made_up = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    variants = [" ".join([*words[:at], word, *words[at:]]) for word in made_up for at in [rng.randrange(3, 12)]]
    texts = [" ".join(words), *variants]
    sets = [{t[i : i + 8] for i in range(len(t) - 7)} for t in texts]
    alike = [len(s & sets[0]) >= 0.8 * len(s | sets[0]) for s in sets]
    assert all(alike)
    found = fuzzy_lines.without_repeated_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()
    assert {r.doc_id for r in found if r.lines_removed == 0} == {0}


@pytest.mark.parametrize("crowded", [0, 1000])
def test_repeated_strings_match_brute_force(spark, crowded):
    rng = random.Random(6)
    shared = " ".join(sentence(rng, 60))
    texts: list[str | None] = [*ODD, "ab" * 400, shared[:200], shared[1:200]]
    texts += [" ".join(sentence(rng, 20)) + shared[i : i + 205 + i] + " ".join(sentence(rng, 20)) for i in range(0, 90, 7)]
    raw = [(t or "").encode() for t in texts]
    counts: dict[bytes, int] = {}
    for data in raw:
        for i in range(len(data) - 199):
            counts[data[i : i + 200]] = counts.get(data[i : i + 200], 0) + 1
    # Rows that repeat an id are no second place for their text, and the smaller text counts.
    repeated = [*rows_of(texts)[5:15], (8, "~" + shared, "x"), (None, shared, "x")]
    documents = spark.createDataFrame(rows_of(texts) + repeated, SCHEMA)
    rows = suffix_index.without_repeats(documents, crowded).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    assert suffix_index.without_repeats(documents.limit(0), crowded).count() == 0
    for doc, data in enumerate(raw):
        hit = bytearray(len(data))
        for i in range(len(data) - 199):
            if counts[data[i : i + 200]] > 1:
                hit[i : i + 200] = b"\x01" * 200
        kept = bytes(b for b, h in zip(data, hit, strict=True) if not h)
        spans = len(re.findall(rb"\x01+", bytes(hit)))
        row = found[doc]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(hit), spans)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()


TRICKY = [*ODD, "It's <|endoftext|>x<|ENDOFTEXT|>", "ΑΣ Σ İI ﬁ x́", "12ab!?\t\x1c. z", "  two  spaces ", "日本 🤗"]


@pytest.mark.parametrize("common", [0, 1000])
def test_token_counts_equal_the_library(spark, common):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.createDataFrame([*rows_of(TRICKY), (0, None, "x")], SCHEMA)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents, path, limit=5, common=common).collect()}
    for i, text in enumerate(TRICKY):
        n = len(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 5)


def test_piece_ids_equal_the_library_and_decode_to_the_text(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.encode(spark.createDataFrame(rows_of(TRICKY), SCHEMA), model)
    for row in pieces.decode(encoded, model).collect():
        assert row.token_ids == library.encode(TRICKY[row.doc_id] or "")
        assert row.decoded == (TRICKY[row.doc_id] or "")


def test_new_words_are_encoded_without_merging_every_pair(monkeypatch):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, library = pieces.load_model(path), sentencepiece.SentencePieceProcessor(model_file=path)
    merged, calls = pieces.PieceModel._merged, []
    monkeypatch.setattr(pieces.PieceModel, "_merged", lambda *a: calls.append(a[1]) or merged(*a))
    # Made-up words, each seen once, some with characters that are no pieces.
    rng = random.Random(4)
    syllables = ["th", "ing", "er", "an", "aaa", "tion", "s", "ed", ",", "ü", "日", "🤗", "\u0378", "ab", "0", "11"]
    text = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 9))) for _ in range(5000))
    assert model.encode(text) == library.encode(text)
    assert len(calls) == len(set(calls))


def test_words_of_mixed_texts_get_their_own_language():
    rng = random.Random(8)
    speak = {"a": ("stra", "kol", "wen", "isch"), "b": ("ette", "oix", "que", "lle")}
    talk = lambda lang, n: ["".join(rng.choices(speak[lang], k=3)) for _ in range(n)]
    model = word_languages.train([talk(x, 80) for x in "ab" * 20], list("ab" * 20))
    chances, _ = model.word_chances([talk("a", 30) + talk("b", 40)])
    assert (chances.argmax(axis=1) == [0] * 30 + [1] * 40).mean() > 0.95
    assert model.shares([None, "", "12 ½"]).sum() == 0


@pytest.mark.parametrize("block", [2, 3, 512])
def test_word_chances_equal_listing_all_paths(monkeypatch, block):
    monkeypatch.setattr(word_languages, "BLOCK", block)
    random_values = np.random.default_rng(6)
    model = word_languages.WordLanguages(list("abc"), random_values.normal(size=(word_languages.BUCKETS, 3)), random_values.normal(size=(3, 3)))
    texts = [["kala", "x", "monu", "kala", "reti", "so", "x"], [], ["x"], ["so", "reti", "monu"]]
    chances, counts = model.word_chances(texts)
    for words, found in zip(texts, np.split(chances, np.cumsum(counts)[:-1]), strict=True):
        scores = word_languages.word_scores(model.weights, *word_languages.features(words))
        expected = np.zeros((len(words), 3))
        for path in itertools.product(range(3), repeat=len(words)):
            moves = sum(model.moves[a, b] for a, b in itertools.pairwise(path))
            expected[np.arange(len(words)), path] += np.exp(moves + sum(scores[i, x] for i, x in enumerate(path)))
        assert np.allclose(found, expected / expected.sum(axis=1, keepdims=True))


def test_every_letter_of_a_long_word_counts():
    word = "ab" * 40
    table, counts = word_languages.features([word, word[:39] + "x" + word[40:], "", "é"])
    parts = np.split(table, np.cumsum(counts)[:-1])
    assert counts.tolist() == [81 + 80 + 3, 81 + 80 + 3, 1 + 3, 2 + 1 + 3]
    assert len(set(parts[1].tolist()) - set(parts[0].tolist())) >= 6
    assert np.array_equal(word_languages.features(["é"])[0], parts[3])


def test_words_can_speak_for_a_clean_text():
    """Feature 0 marks toxic texts unless feature 1 is there too; the others say nothing."""
    rng = np.random.default_rng(4)
    present = rng.random((600, 40)) < 0.4
    toxic = present[:, 0] & ~present[:, 1]
    owner, feature = np.nonzero(present)
    weights, thresholds = severity.fit_ordinal(owner, feature, toxic[:, None].astype(float), 40)
    assert weights[0] > 2 and weights[1] < -2 and np.abs(weights[2:]).max() < 1
    assert (((present @ weights) > thresholds[0]) == toxic).all()


def test_severity_follows_the_marked_words(spark):
    rng = random.Random(9)
    texts = [" ".join(sentence(rng, 40) + ["vile"] * (i % 4 == 0) + ["foul"] * (i % 8 == 0)) for i in range(300)]
    documents = spark.createDataFrame(rows_of(texts), SCHEMA)
    labels = spark.createDataFrame([(i, (i % 4 == 0) + (i % 8 == 0)) for i in range(200)] + [(None, 1), (201, None)], "doc_id bigint, flag int")
    model = severity.fit(documents, labels)
    assert model.grades.tolist() == [1, 2] and len(model.thresholds) == 2
    scored = {r.doc_id: r for r in severity.score(documents, model).collect()}
    assert all(scored[i].toxic == (i % 4 == 0) for i in range(200, 300))
    assert all(scored[i].severity == (i % 4 == 0) + (i % 8 == 0) for i in range(200, 300))
    two_grades = severity.fit(documents, labels.selectExpr("doc_id", "least(flag, 1) as flag"))
    assert len(two_grades.thresholds) == 1
    assert [r.toxic for r in severity.score(documents, two_grades).orderBy("doc_id").collect()] == [i % 4 == 0 for i in range(300)]
    assert scored[208].expected_severity > scored[204].expected_severity > scored[201].expected_severity
    assert severity.score(spark.createDataFrame(rows_of(ODD), SCHEMA), model).where("toxic").count() == 0
    assert severity.fit(documents, labels.limit(0)).chances(texts[:1])[0, 0] < 0.01
