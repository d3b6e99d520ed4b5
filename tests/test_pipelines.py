"""Dimensions and fact tables against the plain-Python versions, on the smallest tables."""

from collections import Counter

import pytest

from ballotflow.jobs import dimension_jobs, municipal_jobs, presidential_jobs
from by_hand import alias_index, municipal_facts, parties, presidential_facts


def test_party_dimension(spark, small):
    got = [tuple(r) for r in dimension_jobs.party_dimension(spark, small).orderBy("id").collect()]
    assert got == parties(small)


def test_alias_index(spark, small):
    got = {r.key: r.candidat_id for r in dimension_jobs.candidate_alias_index(spark, small).collect()}
    assert got == alias_index(small)


@pytest.mark.parametrize("job, reference", [
    (presidential_jobs.presidential_results, presidential_facts),
    (municipal_jobs.municipal_results, municipal_facts),
])
def test_facts_and_ids(spark, small, job, reference):
    rows = [tuple(r) for r in job(spark, small).orderBy("id").collect()]
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    assert [r[1:] for r in rows] == reference(small)


def test_loaded_plus_left_out_votes_equal_slate_votes(spark, small):
    from ballotflow.jobs.source_jobs import audit_row_counts

    left = {r[0]: r[1] for r in municipal_jobs.left_out_slates(spark, small).groupBy("entry_id").sum("votes").collect()}
    audit = audit_row_counts(spark, small).where("election = 'municipal'").collect()
    assert audit
    for r in audit:
        assert r.votes_read == r.votes_loaded + left.get(r.entry_id, 0), r.entry_id


def test_stream_totals_equal_batch_totals(spark, small):
    from ballotflow.streaming.jobs import live_vote_totals_stream

    batch = presidential_jobs.candidate_vote_totals(spark, small).select(
        "annee", "num_tour", "candidat_id", "votes", "lines")
    stream = live_vote_totals_stream(spark, small)
    assert Counter(map(tuple, stream.collect())) == Counter(map(tuple, batch.collect()))


def test_numbering_does_not_parse_the_files_again(spark, small, capsys):
    facts = municipal_jobs.municipal_results(spark, small)
    capsys.readouterr()
    facts.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
