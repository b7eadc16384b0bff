"""The operators applied to the whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vicinity.llm import containment, fuzzy_lines, mtree, ngram_join, pieces, severity, suffix_index, warc, word_languages
from vicinity.llm import exact_copies as exact_copies_
from vicinity.llm import pivot_clusters
from vicinity.llm import token_counts as token_counts_
from vicinity.sources.tables import load_table


def toxicity_model(spark: SparkSession, data_dir: str) -> severity.SeverityModel:
    """The severity model fitted on the labelled documents of the folder."""
    labels = load_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("flag"))
    return severity.fit(load_table(spark, data_dir, "documents"), labels)


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity, grade and toxic flag of every document."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return severity.score(documents, toxicity_model(spark, data_dir)).drop("text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return ngram_join.near_duplicates(load_table(spark, data_dir, "documents"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return containment.contained_items(
        load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and token count of every document for the lower-case word tokenizer."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts_.count_tokens(load_table(spark, data_dir, "documents"), tokenizer)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner-product partners of every fiftieth vector among all others."""
    return mtree.top_k(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What reading the pages back from their WARC archives gives."""
    pages = warc.archive_pages(load_table(spark, data_dir, "pages"))
    return pages.select(*[c for c in pages.columns if c != "url"], "url")


def piece_model() -> pieces.PieceModel:
    """The SentencePiece model of the tokenizer folder."""
    return pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model = piece_model()
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = pieces.encode(documents, model, decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "n_tokens", "token_ids", same.alias("round_trip"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    The third whose id's checksum leaves remainder 1 is held out of training.
    """
    documents = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = word_languages.fit(documents.where(~held_out).select("doc_id", "text", "lang"))
    labelled = word_languages.label(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents or lines already have."""
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return fuzzy_lines.without_repeated_lines(documents)


def documents_without_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of the rest."""
    cut = suffix_index.without_repeats(load_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document each document is a copy of, and the digest of its text."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    documents = load_table(spark, data_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    found = exact_copies_.exact_copies(documents)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, after five rounds from 40 vectors drawn by hash."""
    members, centroids = pivot_clusters.cluster_vectors(
        load_table(spark, data_dir, "embeddings"), lambda vec_id: F.sha2(F.concat(F.lit("2:"), vec_id.cast("string")), 256)
    )
    rows = centroids.collect()
    totals = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(sum(r.inertia for r in rows)).cast("bigint").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    # One row per cluster, so the broadcast is bounded.
    joined = members.join(F.broadcast(totals), "cluster")
    return joined.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
