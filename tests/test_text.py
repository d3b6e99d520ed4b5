"""Cell cleaning, header names and count parsing."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ballotflow.functions.numbers import count_problem
from ballotflow.functions.text import UNICODE_WHITESPACE, clean_text, dedupe_names, header_name
from by_hand import clean


def _one(spark, expr, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_clean_text_strips_unicode_space_and_tokens(spark):
    rows = [("\xa0 Paris\t",), (" NA ",), ("",), (None,), ("�Lyon�",), ("a  b",), ("null",), (" ",)]
    got = _one(spark, clean_text("v"), rows)
    assert got == ["Paris", None, None, None, "Lyon", "a  b", None, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(UNICODE_WHITESPACE[:6]) + list("aé-N/A� ")),
                        max_size=8), min_size=1, max_size=12))
def test_clean_text_matches_rules_and_is_idempotent(spark, values):
    rows = [(v,) for v in values]
    once = _one(spark, clean_text("v"), rows)
    assert once == [clean(v) for v in values]
    twice = _one(spark, clean_text(clean_text("v")), rows)
    assert twice == once


def test_header_names_suffix_collisions(spark):
    df = spark.createDataFrame([(["Total", " total ", "a.b", "Total"],)], "h array<string>")
    got = df.select(dedupe_names(F.transform("h", header_name))).first()[0]
    assert got == ["total", "total_2", "a.b", "total_3"]


def test_count_problems(spark):
    got = _one(spark, count_problem("d"), [(12.0,), (12.5,), (-3.0,), (3e9,), (None,)], "d double")
    assert got == [None, "fraction", "negative", "overflow", None]
