"""Writing tables: appends by column name, full replaces, and JDBC targets.

File targets are Parquet folders or catalog tables. JDBC targets take the
caller's connection options (url, user, password, driver); nothing here
holds credentials. Only file targets have tests; try a JDBC target on a copy first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def seed_table(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Ordered literal records as a table, with an ``ordinal`` column giving their order."""
    rows = [dict(r, ordinal=i) for i, r in enumerate(records, start=1)]
    return spark.createDataFrame(rows, schema)


def append_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append rows by column name to a folder, a catalog table or a JDBC table."""
    if fmt == "jdbc":
        opts = dict(options or {})
        table = opts.pop("dbtable", target)
        df.write.mode("append").jdbc(opts.pop("url"), table, properties=opts)
    elif fmt == "table":
        df.write.mode("append").saveAsTable(target)
    else:
        df.write.mode("append").format(fmt).save(target)


def replace_table(df: DataFrame, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace a table's rows; JDBC targets are truncated, keeping their definition and keys."""
    if fmt == "jdbc":
        opts = dict(options or {})
        table = opts.pop("dbtable", target)
        (df.write.mode("overwrite").option("truncate", "true").option("cascadeTruncate", "true")
         .jdbc(opts.pop("url"), table, properties=opts))
    elif fmt == "table":
        df.write.mode("overwrite").saveAsTable(target)
    else:
        df.write.mode("overwrite").format(fmt).save(target)
