"""Generic loading operators: selection rules, lookups, conformance."""

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from ballotflow.operators import columns as ops
from ballotflow.sources import sinks


def test_select_by_rule(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0, 3.0)], "bureau string, nb_voix_x double, y double, `2003-t1` double")
    assert ops.select_by_rule(df, prefix="nb_voix_") == ["nb_voix_x"]
    assert ops.select_by_rule(df, contains="-t") == ["2003-t1"]
    assert ops.select_by_rule(df, exclude=["bureau"]) == ["nb_voix_x", "y", "2003-t1"]
    assert ops.select_by_rule(df, allow=["y", "zz", "bureau", "y"]) == ["y", "bureau"]
    assert ops.select_by_rule(df, text_only=True) == ["bureau"]


def test_lookup_never_multiplies_rows(spark):
    facts = spark.createDataFrame([("a",), ("b",), ("a",)], "label string")
    index = spark.createDataFrame([("A", 1), ("B", None)], "key string, candidat_id long")
    got = ops.lookup_id(facts, F.upper("label"), index).collect()
    assert sorted((r.label, r.candidat_id) for r in got) == [("a", 1), ("a", 1), ("b", None)]


def test_conform_rejects_fractions_and_fills_missing_columns(spark):
    df = spark.createDataFrame([("12.0", "x"), (" 12", "y"), ("12.5", "z"), (None, "w")], "nb_voix string, nom string")
    schema = StructType([StructField("nom", StringType()), StructField("nb_voix", IntegerType()),
                         StructField("popularite", DoubleType())])
    ok, rejected = ops.conform_to_schema(df, schema)
    assert sorted(tuple(r) for r in ok.collect()) == [("w", None, None), ("x", 12, None), ("y", 12, None)]
    assert [r.nom for r in rejected.collect()] == ["z"]


def test_attach_dimension_returns_rejects(spark):
    facts = spark.createDataFrame([(1, 5), (2, 9)], "id long, candidat_id long")
    dim = spark.createDataFrame([(5, "N")], "id long, nom string")
    joined, rejected = ops.attach_dimension(facts, dim, "candidat_id", columns=["nom"])
    assert [tuple(r) for r in joined.select("id", "nom").collect()] == [(1, "N")]
    assert [r.id for r in rejected.collect()] == [2]


def test_small_loading_steps(spark):
    df = spark.createDataFrame([("a", 1), ("A", None), (None, 3)], "nom string, n int")
    assert ops.rename_if_present(df, {"nom": "name", "absent": "x"}).columns == ["name", "n"]
    assert [tuple(r) for r in ops.filter_equals(df, "nom", "a").collect()] == [("a", 1)]
    assert ops.drop_incomplete_rows(df).count() == 1 and ops.drop_incomplete_rows(df, ["n"]).count() == 2
    tagged = ops.tag_constants(df, {"annee": (2014, "int"), "popularite": (None, "double")})
    assert tagged.dtypes[2:] == [("annee", "int"), ("popularite", "double")]
    assert sorted(map(tuple, ops.union_sources([df, df.select("n")]).collect()), key=str) == sorted(
        [("a", 1), ("A", None), (None, 3), (None, 1), (None, None), (None, 3)], key=str)


def test_tables_are_seeded_appended_and_replaced(spark, scratch):
    seed = sinks.seed_table(spark, [{"nom": "b"}, {"nom": "a"}], "nom string, ordinal long")
    assert [tuple(r) for r in seed.collect()] == [("b", 1), ("a", 2)]
    target = f"{scratch}/table"
    sinks.append_table(seed, target)
    sinks.append_table(seed.select("ordinal", "nom"), target)  # by name, not by position
    assert sorted(map(tuple, spark.read.parquet(target).select("nom", "ordinal").collect())) == [("a", 2), ("a", 2), ("b", 1), ("b", 1)]
    sinks.replace_table(seed.limit(1), target)
    assert spark.read.parquet(target).count() == 1
