"""Generic DataFrame operators for loading tables: projections, lookups, conformance.

These are the small building blocks the pipelines compose, written so they can
be applied to any table with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, ShortType, StringType, StructType

from ballotflow.functions.text import clean_text


def rename_if_present(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns that exist; absent names are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def select_by_rule(df: DataFrame, *, prefix: str | None = None, contains: str | None = None,
                   exclude: Iterable[str] = (), allow: Sequence[str] | None = None,
                   text_only: bool = False) -> list[str]:
    """Names of the columns a rule picks, in table order (or allow-list order).

    ``allow`` keeps the allow-listed names that are present, in allow-list
    order; the other rules filter the table's columns.
    """
    if allow is not None:
        present = set(df.columns)
        seen: list[str] = []
        for name in allow:
            if name in present and name not in seen:
                seen.append(name)
        return seen
    out = []
    excluded = set(exclude)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in df.columns:
        if c in excluded or (prefix and not c.startswith(prefix)) or (contains and contains not in c):
            continue
        if text_only and not isinstance(types[c], StringType):
            continue
        out.append(c)
    return out


def tag_constants(df: DataFrame, values: dict[str, tuple[object, str]]) -> DataFrame:
    """Add constant columns: ``{name: (value, type)}``; a None value gives a typed null."""
    return df.withColumns({n: F.lit(v).cast(t) for n, (v, t) in values.items()})


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Rows whose column equals the value exactly (case-sensitive for text)."""
    return df.where(F.col(column) == F.lit(value))


def drop_incomplete_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any column, or in the named ones."""
    cols = list(subset) if subset is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"`{c}`").isNotNull()
    return df.where(cond)


def clean_string_columns(df: DataFrame) -> DataFrame:
    """Clean every text column: U+FFFD removed, white space stripped, missing tokens null."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: clean_text(F.col(f"`{c}`")) for c in text})


def enrich_left(spine: DataFrame, measures: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join each (table, keys) onto the spine in turn; no match gives nulls."""
    out = spine
    for table, keys in measures:
        out = out.join(table, list(keys), "left")
    return out


def distinct_first_seen(df: DataFrame, cols: Sequence[str], order: str, first: str = "first_seen") -> DataFrame:
    """Distinct values of ``cols`` with the smallest ``order`` at which each appears."""
    return df.groupBy(*cols).agg(F.min(order).alias(first))


def lookup_id(df: DataFrame, key: Column, index: DataFrame, index_key: str = "key",
              index_id: str = "candidat_id", out: str = "candidat_id") -> DataFrame:
    """Map ``key`` to an id through a key-unique index; a miss gives null, rows never multiply."""
    idx = index.select(F.col(index_key).alias("_lookup_key"), F.col(index_id).alias(out))
    return df.withColumn("_lookup_key", key).join(idx, "_lookup_key", "left").drop("_lookup_key")


def attach_dimension(facts: DataFrame, dim: DataFrame, fk: str, pk: str = "id",
                     columns: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Inner-join facts to a dimension, copying ``columns``; also return the rejected facts."""
    d = dim.select(F.col(pk).alias(fk), *columns)
    return facts.join(d, fk, "inner"), facts.join(d.select(fk), fk, "left_anti")


_INTEGRAL = (IntegerType, LongType, ShortType)


def conform_to_schema(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Coerce rows to a declared table; omitted columns become null.

    Integer targets accept whole numbers only (230.0 becomes 230); a row with
    a fractional or out-of-range value goes to the second, rejected table
    instead of being rounded or truncated.
    """
    present = set(df.columns)
    exprs, bad = [], F.lit(False)
    for f in schema.fields:
        if f.name not in present:
            exprs.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = F.col(f"`{f.name}`")
        if isinstance(f.dataType, _INTEGRAL):
            d = src.try_cast("double")
            fits = d.isNull() | (((d % F.lit(1.0)) == 0) & (d.try_cast(f.dataType).isNotNull()))
            bad = bad | ~fits
            exprs.append(F.when(fits, d.try_cast(f.dataType)).alias(f.name))
        else:
            exprs.append(_cast(src, f.dataType).alias(f.name))
    checked = df.withColumn("_reject", bad)
    return (checked.where(~F.col("_reject")).select(*exprs),
            checked.where(F.col("_reject")).drop("_reject"))


def _cast(c: Column, t: DataType) -> Column:
    return c.try_cast(t)


def union_sources(parts: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
