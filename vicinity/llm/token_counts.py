"""Token counts of whole texts without producing token ids.

A byte-pair tokenizer splits a text into pre-tokens and cuts each pre-token
into pieces on its own. So every text is split once, and its pre-token frequencies are
stored. Each distinct pre-token is cut once for the whole corpus. A document's count is
the sum of piece counts over its pre-token frequencies.

The piece counts of the ``COMMON`` most frequent pre-tokens, a bounded table,
are sent to every task; only frequencies of the others are shuffled to their piece
counts. The tokenizer file must hold a regular-expression splitter that keeps
only what it matches. Its special strings count as one token each.

Rows that repeat a ``doc_id`` are taken for copies and give one row; rows
without one are left out. A null text counts as empty.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, reduce

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vicinity.llm.batches import runs
from vicinity.operators.joins import splittable_join
from vicinity.sources.storage import stored

COMMON = 400_000


@dataclass
class PreTokenizer:
    """The splitting part of a tokenizer file, and its piece counts per pre-token."""

    definition: str

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    @cached_property
    def tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> regex.Pattern:
        splitter = json.loads(self.definition)["pre_tokenizer"]
        parts = splitter.get("pretokenizers", [splitter])
        split = next(p for p in parts if p["type"] == "Split")
        if not (split["behavior"] == "Removed" and split["invert"]):
            raise ValueError("the tokenizer's splitter must keep only what it matches")
        return regex.compile(split["pattern"]["Regex"])

    @cached_property
    def _special(self) -> regex.Pattern | None:
        added = [t["content"] for t in json.loads(self.definition)["added_tokens"]]
        return regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def frequencies(self, text: str | None) -> tuple[Counter, int]:
        """The text's pre-tokens with their frequencies, and the number of special strings."""
        parts = self._special.split(text or "") if self._special else [text or ""]
        found: Counter = Counter()
        for part in parts:
            # Plain ASCII has only upper case to fold; the library handles the rest.
            folded = part.lower() if part.isascii() and part.isprintable() else self._normalized(part)
            found.update(self._words.findall(folded))
        return found, len(parts) - 1

    def _normalized(self, text: str) -> str:
        return self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text

    def piece_counts(self, words: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]


def frequency_table(documents: DataFrame, splitter: PreTokenizer) -> DataFrame:
    """``(doc_id, n_bytes, special, words)`` of ``(doc_id, text)``: each text's size, number of
    special strings and pre-tokens ``(word, n)`` with their frequency, stored in the shared folder."""
    fields = "doc_id bigint, n_bytes bigint, special bigint, words array<struct<word:string,n:int>>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in runs(whole, 1)):
            special, offsets, words, counts = [], [0], [], []
            for text in batch.column(1).to_pylist():
                found, tokens = splitter.frequencies(text)
                special.append(tokens)
                words += found.keys()
                counts += found.values()
                offsets.append(len(words))
            pairs = pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int32())], names=["word", "n"])
            sizes = pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(special, pa.int64()), lists], names=["doc_id", "n_bytes", "special", "words"])

    return stored(documents.mapInArrow(split, fields), "token-frequencies")


def piece_table(frequencies: DataFrame, splitter: PreTokenizer) -> DataFrame:
    """``(word, n, pieces)``: every distinct pre-token, its frequency and its number of pieces, stored in the shared folder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = splitter.piece_counts(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int32())], names=["word", "n", "pieces"])

    words = frequencies.select(F.inline("words")).groupBy("word").agg(F.sum("n").alias("n"))
    return stored(words.mapInArrow(cut, "word string, n bigint, pieces int"), "token-pieces")


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048, common: int = COMMON) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` for every document."""
    with open(tokenizer_file, encoding="utf-8") as file:
        splitter = PreTokenizer(file.read())
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where("doc_id is not null")
    frequencies = frequency_table(documents, splitter)
    table = piece_table(frequencies, splitter)
    frequent = table.orderBy(F.desc("n"), "word").limit(common).select("word", "pieces")

    # One row per document for all its common pre-tokens, and one for each other pre-token.
    found = frequencies.select("doc_id", F.inline("words")).join(F.broadcast(frequent), "word", "left")
    rare = F.when(F.col("pieces").isNull(), F.col("word")).alias("word")
    sums = stored(found.groupBy("doc_id", rare).agg(F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("tokens")), "token-sums")
    others = splittable_join(sums.where("word is not null"), table.select("word", "pieces"), ["word"])
    size = F.lit(None).cast("bigint").alias("n_bytes")
    parts = [
        frequencies.select("doc_id", "n_bytes", F.col("special").alias("tokens")),
        sums.where("word is null").select("doc_id", size, "tokens"),
        others.select("doc_id", size, (F.col("tokens") * F.col("pieces")).alias("tokens")),
    ]
    # A repeated row adds its tokens and one more size, so the quotient stays the same.
    total = F.sum("tokens") / F.count("n_bytes")
    return (
        reduce(DataFrame.unionByName, parts)
        .groupBy("doc_id")
        .agg(F.max("n_bytes").alias("n_bytes"), total.cast("bigint").alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
