"""From raw documents to training sequences: drop poor text and near copies, mask secrets, pack.

Every stage is written to the shared folder before the next one reads it, so a
lost executor costs at most one stage.

Null and empty texts are documents like any others: they are scored, never linked with
each other, and packed as an end token alone. Of rows that repeat a document and its text,
one is kept. Further columns pass through all stages but the last, whatever their names.
Without documents, the result is empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotflow.jobs.common import read_table, scratch_dir
from ballotflow.llm import jaccard_join, packing, quality, secret_scan
from ballotflow.llm.queries import tokenizer

PACKED_ROWS = 10_000  # documents packed by one task, which holds their ids


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id."""
    return jaccard_join.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mask."""
    return secret_scan.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of text with its token ids and its place in a sequence of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), group_rows=PACKED_ROWS, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        target = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
