"""Corpus jobs over the tables of one folder: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotflow.jobs.common import read_table
from ballotflow.llm import (fingerprints, jaccard_join, lexical_search, license_scan, neighbours, packing, quality,
                            secret_scan, segment_samples, source_divergence, stream_packing, token_counts, url_trust)


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct segmentations of every document, for training with subword regularisation."""
    return segment_samples.sample_segmentations(read_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy with a changed ending."""
    return fingerprints.compare_with_edits(read_table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed a context of 4096."""
    return token_counts.document_lengths(read_table(spark, tables_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, with their places."""
    return secret_scan.secret_report(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page may be used."""
    return url_trust.judge_pages(read_table(spark, tables_dir, "pages"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return license_scan.find_licenses(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return jaccard_join.group_documents(read_table(spark, tables_dir, "documents"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of a language are apart, and each one's most typical terms."""
    return source_divergence.audit_sources(read_table(spark, tables_dir, "documents"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, as a search engine would rank them."""
    return lexical_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def stream_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens, packed as documents are read."""
    return stream_packing.pack_stream(read_table(spark, tables_dir, "documents"), tokenizer("byte_bpe_50k.json"))
