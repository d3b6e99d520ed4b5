"""Plan shape: no row-at-a-time Python, pruned scans, and the reshape law."""

import duckdb
from pyspark.sql import functions as F

from ballotflow.jobs import landing_jobs, presidential_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_presidential_facts_stay_in_the_jvm(spark, small):
    df = presidential_jobs.presidential_results(spark, small)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final and "*(" in final


def test_catalogue_reads_only_what_it_needs(spark, small):
    plan = _plan(landing_jobs.catalog_files(spark, small))
    assert "modificationTime" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "BatchEvalPython" not in plan


def test_unpivot_rows_equal_rows_times_candidate_columns(spark, small):
    p = presidential_jobs.presidential(spark, small)
    expected = 0
    for s in p.layout.sources:
        n = duckdb.sql(f"select count(*) from '{small}/presidential_returns.parquet' "
                       f"where source_file = '{s.file_name}'").fetchall()[0][0]
        expected += n * len(s.candidate_fields())
    got = presidential_jobs.unpivot_keyed(spark, small)
    assert got.count() == expected
    assert got.where(F.col("nb_voix").isNull()).count() > 0 or expected == 0
