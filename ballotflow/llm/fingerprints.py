"""Document fingerprints: the k smallest hashes among a text's five-word shingles.

Equal texts have equal fingerprints. Two fingerprints estimate how much their texts share,
and the fingerprint of a whole follows from those of its parts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.operators.boundary import evaluate_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
BUCKET_ROWS, MOST_BUCKETS = 1000, 4000
WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """Lower-cased words between ASCII white space."""
    trimmed = F.btrim(F.lower(text), F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def sketch(word_list: str, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a column of words; a shorter text is one shingle."""
    last = F.greatest(F.size(word_list) - SHINGLE_WORDS, F.lit(0))
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(word_list, i, SHINGLE_WORDS)))
    return F.when(F.size(word_list) > 0, F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)).otherwise(
        F.array().cast("array<bigint>"))


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of two texts; 1 if both are empty."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 if the first is empty."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / F.greatest(distinct_shingles(a, k), F.lit(1.0))))


def as_text(a: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def with_next(docs: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; the last row gets the first one's.

    Rows fall into ranges of ids whose bounds are ids themselves. The first row of each range also visits the
    range before it, so every range is put in order on its own. ``ids`` has the same ids as ``docs`` and is
    cheap to read.
    """
    n = ids.count()
    parts = min(MOST_BUCKETS, math.ceil(n / BUCKET_ROWS)) or 1
    found = ids.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts + 1)], 10 * parts + 1000), F.max("doc_id")).first()
    bounds = sorted({*(found[0] or []), *([] if found[1] is None else [found[1]])}) or [0]
    listed = F.array(*map(F.lit, bounds)) if len(bounds) < 50 else F.from_json(F.lit(str(bounds)), "array<bigint>")
    bucket = F.greatest(F.size(F.filter(listed, lambda b: b < F.col("doc_id"))), F.lit(0))
    seats = F.array_compact(F.array(
        F.struct(bucket.alias("bucket"), F.lit(False).alias("visitor")),
        F.when(F.array_contains(listed, F.col("doc_id")), F.struct(((bucket + 1) % len(bounds)).alias("bucket"), F.lit(True).alias("visitor")))))
    order = Window.partitionBy("seat.bucket").orderBy("seat.visitor", F.desc_nulls_last("doc_id"), *columns)
    seated = docs.withColumn("seat", F.explode(seats))
    return (seated.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .filter("NOT seat.visitor").drop("seat"))


def compare_with_edits(docs: DataFrame, k: int = SKETCH_SIZE) -> DataFrame:
    """Fingerprint every text, and an edited copy whose last third comes from the start of the next document.

    The next document has the next smaller ``doc_id``; the last one is followed by the first. Returns doc_id,
    n_chars, edited_sha256, both fingerprints, the likeness of the text to its edited copy and to the next
    document, and the estimated number of distinct shingles. A null text counts as empty; repeated rows stand
    next to each other; columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = evaluate_once(texts, ["doc_id", "text"], words=words(F.col("text")))
    sketched = evaluate_once(split, ["doc_id", "text"], sketch=sketch("words", k))
    beside = with_next(sketched, docs.select("doc_id"), ["text", "sketch"])
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) AS int))"),
                      F.substring(F.col("next_text"), F.lit(1), cut))
    changed = evaluate_once(beside, ["doc_id", "sketch", "next_sketch"], n_chars=n.cast("long"), edited=edited)
    split_again = evaluate_once(changed, ["doc_id", "sketch", "next_sketch", "n_chars"],
                                edited_sha256=F.sha2("edited", 256), words=words(F.col("edited")))
    done = evaluate_once(split_again, ["doc_id", "sketch", "next_sketch", "n_chars", "edited_sha256"], other=sketch("words", k))
    own, other = F.col("sketch"), F.col("other")
    return done.select("doc_id", "n_chars", "edited_sha256", as_text(own).alias("fingerprint"), as_text(other).alias("edited_fingerprint"),
                       resemblance(own, other, k).alias("near_edited"), resemblance(own, F.col("next_sketch"), k).alias("near_next"),
                       distinct_shingles(own, k).alias("distinct_shingles"))
