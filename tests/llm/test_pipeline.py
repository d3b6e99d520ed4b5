"""All stages in a row, on small invented tables."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, spans string, kinds int, candidate_id long, n_chars long"


def packed(spark, folder: str, rows: list[tuple]) -> dict[int, list[int]]:
    """Token ids of each document that comes out of the pipeline."""
    spark.createDataFrame(rows, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1) for i, *_ in rows[:20]], "doc_id long, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id].append((r.piece, np.frombuffer(bytes(r.ids), "<u4").tolist()))
    return {i: [t for _, ids in sorted(found) for t in ids] for i, found in pieces.items()}


def test_odd_documents_pass_through_all_stages(spark, scratch, odd_texts, prose, tokenizer_file, monkeypatch):
    import tokenizers

    monkeypatch.setattr(corpus_pipeline.quality, "keep_good", lambda docs, labels: docs)  # too few rows to learn from
    secret = "password = hunter2hunter2"  # made up
    rows = [(i, t, "s", 3, 5, len(t or "")) for i, t, *_ in odd_texts]
    rows += [(100 + i, t, None, None, None, len(t)) for i, t in enumerate(prose[:10])]
    rows += [(200, prose[0] + " end", "x", 1, 100, 1), (300, "my " + secret, "x", 1, 300, 28)]
    library = tokenizers.Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = {i: [*library.encode((t or "").replace(secret, "[SECRET]"), add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    del want[200], want[10]  # near copies of others
    assert packed(spark, scratch, rows) == want


def test_the_pipeline_without_documents(spark, scratch, tokenizer_file):
    assert packed(spark, scratch, []) == {}


def test_masking_keeps_other_columns(spark):
    from ballotflow.llm.secret_scan import redact

    rows = [(1, "token: abcdefabcdef01 x", "spans", 7, 8, 23), (2, None, None, None, 2, None)]  # made-up token
    docs = spark.createDataFrame(rows, COLUMNS)
    assert redact(docs).schema == docs.schema
    assert sorted(map(tuple, redact(docs).collect())) == [(1, "[SECRET] x", "spans", 7, 8, 10), rows[1]]
