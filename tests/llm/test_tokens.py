"""Token counts, packing and sampled segmentations against the tokenizer libraries."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from ballotflow.llm import packing, segment_samples, stream_packing, token_counts


def test_counts_equal_the_library(frame, odd_texts, prose, tokenizer_file):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = odd_texts + [(100 + i, t, None, None) for i, t in enumerate(prose)]
    got = token_counts.document_lengths(frame(rows), model, limit=500).collect()
    want = [(i, len((t or "").encode()), len(library.encode(t or "")), len(library.encode(t or "")) > 500) for i, t, *_ in rows]
    assert sorted(map(tuple, got)) == sorted(want)


def test_pieces_fill_sequences_without_gaps(frame, odd_texts, prose, tokenizer_file):
    import tokenizers

    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = [r for r in odd_texts[:13]] + [(100 + i, t, None, None) for i, t in enumerate(prose)]
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t, *_ in rows}
    got = packing.pack_documents(frame(rows), path, capacity=64, group_rows=20, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length == len(r.ids) // 4
    for i, want in ids.items():
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert all(p.length == 64 for p in pieces[1:])
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    least = math.ceil(sum(map(len, ids.values())) / 64)
    assert least <= len(by_sequence) <= 1.15 * least + 2


def test_packing_of_an_empty_table(frame, tokenizer_file):
    assert packing.pack_documents(frame([]), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_segmentations_are_distinct_and_decode(frame, odd_texts, prose, tokenizer_file):
    rows = odd_texts[:13] + [(100 + i, t, None, None) for i, t in enumerate(prose[:10])]
    model = tokenizer_file("piece_bpe_32k.model")
    got = segment_samples.sample_segmentations(frame(rows), model, k=3).collect()
    assert all(r.decodes and 0 <= r.inclusion <= 1 for r in got)
    assert len({(r.doc_id, tuple(r.ids)) for r in got}) == len(got)
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    assert all(sum(r.doc_id == 100 + i for r in got) == 3 for i in range(10))
    again = segment_samples.sample_segmentations(frame(rows[::-1]).repartition(3), model, k=3).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_samples_follow_the_lattice(tokenizer_file):
    """Frequencies of first samples equal probabilities, and inclusion scores give unbiased sums."""
    segmenter = segment_samples.Segmenter(tokenizer_file("piece_bpe_32k.model"), 0.5)
    n = 4000
    samples = list(segmenter.sample(["the in"] * n, np.arange(n).astype(np.uint64), 2))
    share = defaultdict(float)
    for found in samples:
        share[round(found[0][1], 4)] += 1 / n
    top = max(share, key=share.get)
    assert abs(share[top] - math.exp(top)) < 0.03
    total = np.mean([sum(math.exp(log_p) / inclusion for _, log_p, inclusion in found) for found in samples])
    assert abs(total - 1) < 0.02


@pytest.mark.parametrize("open_sequences", [4, 64])
def test_stream_packing_keeps_every_id_once(frame, odd_texts, prose, tokenizer_file, open_sequences):
    import tokenizers

    path = tokenizer_file("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    rows = odd_texts[:13] + [(100 + i, t, None, None) for i, t in enumerate(prose)]
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows}
    got = stream_packing.pack_stream(frame(rows).repartition(3), path, 256, open_sequences=open_sequences, with_ids=True).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and r.length == len(r.ids) // 4 and r.doc_tokens == len(ids[r.doc_id])
    for i, want in ids.items():
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist() == want
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    padding = 0
    for places in by_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 256
        padding += 256 - ends if ends & (ends - 1) else 0
    assert padding <= 0.05 * sum(map(len, ids.values()))


def test_stream_packing_of_repeated_rows_and_of_an_empty_table(frame, odd_texts, tokenizer_file):
    path = tokenizer_file("byte_bpe_50k.json")
    once, twice = (stream_packing.pack_stream(frame(odd_texts[9:10] * n), path) for n in (1, 2))
    assert 2 * once.groupBy().sum("length").first()[0] == twice.groupBy().sum("length").first()[0]
    assert stream_packing.pack_stream(frame([]), path).count() == 0
