"""License notices in texts: MinHash bands retrieve templates, exact shingle containment confirms them.

Windows of several widths slide over a text with half a width of overlap, so every
notice lies whole in a window at most four times its length. Each band is one
minimum hash. There are so many bands that a window which holds enough of a template
shares none with it once in a million times at most. A template of a single shingle
is looked up by that shingle itself, which never misses. Windows without
any of a few anchor words can't hold enough of a template and are passed over.

The notices of the GNU licenses differ in a word or two, so each of them must also
hold the name of its license, followed by its version.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.operators.boundary import evaluate_once

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.75
MOST_MISSED = 1e-6
EXACT = -1  # the band of templates that are looked up by their only shingle
WORD = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"

# Short name, the words between "GNU" and "Public License", and the version, if a notice gives one.
GNU_LICENSES = (
    ("GPL", "General", "1"), ("GPL", "General", "2"), ("GPL", "General", "3"), ("GPL", "General", None),
    ("LGPL", "Library General", "2"), ("LGPL", "Lesser General", "2"), ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3"),
    ("LGPL", "Lesser General", None), ("AGPL", "Affero General", "3"), ("AGPL", "Affero General", None),
)
# Words from a license's name to the version in the longest notice.
WORDS_TO_VERSION = 10


def gnu_name(short: str, version: str | None) -> str:
    """Identifier of a GNU license, such as ``GPL-3.0``; just ``GPL`` if the version is open."""
    return short if version is None else f"{short}-{version}" + ("" if "." in version else ".0")


def gnu_notices() -> tuple:
    """A short notice for every GNU license, and the long one that names a version."""
    found = []
    for short, words, version in GNU_LICENSES:
        name = gnu_name(short, version)
        found.append((name, f"This work is licensed under the GNU {words} Public License" + (f", version {version}." if version else ".")))
        if version:
            found.append((name, f"under the terms of the GNU {words} Public License as published by the Free Software Foundation, "
                                f"either version {version} of the License, or (at your option) any later version"))
    return tuple(found)


def telling_words() -> dict[str, str]:
    """Per GNU license, an expression for its name and the first version after it, in lower-case words that each end with a blank."""
    mark = r"(?:version |v[ .]?)"
    between = rf"(?:(?!gnu |{mark}\d)\S+ ){{0,{WORDS_TO_VERSION - 1}}}"
    found: dict[str, list[str]] = {}
    for short, words, version in GNU_LICENSES:
        after = rf"(?!{between}{mark}\d)" if version is None else rf"{between}{mark}{re.escape(version)}(?:\.0)? "
        found.setdefault(gnu_name(short, version), []).append(rf"\bgnu {words.lower()} public licen[cs]e {after}")
    return {name: "|".join(patterns) for name, patterns in found.items()}


TELLING_WORDS = telling_words()
# Notices as their licenses or common practice word them.
TEMPLATES = gnu_notices() + (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)


def template_words(text: str) -> list[str]:
    """Words of a template, cut like those of a text."""
    return re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())


def anchors(templates: tuple) -> list[str]:
    """Words so chosen that whatever holds enough of a template's shingles holds one of them."""
    chosen: list[str] = []
    for _, text in templates:
        words = template_words(text)
        shingles = {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}
        needed = math.ceil(LEAST_CONTAINMENT * len(shingles))
        free = {s for s in shingles if not set(s) & set(chosen)}
        while len(free) >= needed:
            # Long words are rare in running text.
            best = max({w for s in free for w in s}, key=lambda w: (min(len(w), 8), sum(w in s for s in free), w))
            chosen.append(best)
            free = {s for s in free if best not in s}
    return chosen


def window_width(n_words: int) -> int:
    """The smallest power of two that is at least twice as long, so half-overlapping windows hold a notice whole."""
    return 1 << math.ceil(math.log2(2 * max(n_words, SHINGLE_WORDS)))


def shingles(words: str) -> Column:
    """Distinct hashes of the five-word shingles of a column of words; fewer words are one shingle."""
    last = F.greatest(F.size(words) - SHINGLE_WORDS + 1, F.lit(1))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))


def is_single(text: str) -> bool:
    """Whether a template has one shingle only."""
    return len(template_words(text)) <= SHINGLE_WORDS


def band_count(templates: tuple) -> int:
    """Bands needed so that the template hardest to meet is missed with a probability of ``MOST_MISSED`` at most."""
    alike = [1.0]
    for words in (template_words(text) for _, text in templates if not is_single(text)):
        held = len({tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)})
        needed = math.ceil(LEAST_CONTAINMENT * held)
        alike.append(needed / (window_width(len(words)) - SHINGLE_WORDS + 1 + held - needed))
    return 1 if min(alike) == 1 else math.ceil(math.log(MOST_MISSED) / math.log(1 - min(alike)))


def bands(hashes: str, n: int) -> Column:
    """The smallest hash under each of ``n`` orders, as structs of band and value."""
    return F.array(*[F.struct(F.lit(order).alias("band"), F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(order)))).alias("value"))
                     for order in range(n)])


def exact_bands(hashes: Column) -> Column:
    """Shingles that are looked up themselves, as structs of band and value."""
    return F.transform(hashes, lambda h: F.struct(F.lit(EXACT).alias("band"), h.alias("value")))


def template_table(spark: SparkSession, templates: tuple) -> DataFrame:
    """Templates with their shingles and bands, one row per band."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(window_width(len(template_words(text)))).alias("width"),
                     F.array(*map(F.lit, template_words(text))).alias("words")) for i, (name, text) in enumerate(templates)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    held = table.select("template", "license", "width", shingles("words").alias("held"))
    return held.select("template", "license", "width", "held", F.inline(
        F.when(F.size("held") == 1, exact_bands(F.col("held"))).otherwise(bands("held", band_count(templates)))))


def find_licenses(docs: DataFrame, templates: tuple = TEMPLATES) -> DataFrame:
    """License notices per document: doc_id, license, containment, first_word and n_windows.

    ``containment`` is the largest share of a template's shingles found in one window, at least
    0.75; ``first_word`` is the first word of the first such window. A GNU license is reported only
    under the name and version that its notice gives. Null and empty texts hold no notice. Rows repeated under one doc_id are reported once. An empty table gives an empty result.
    """
    words = anchors(templates)
    lowered = evaluate_once(docs.select("doc_id", "text").filter("text IS NOT NULL"), ["doc_id"], low=F.lower("text"))
    holds = F.lit(False)
    for word in words:
        holds = holds | F.col("low").contains(word)
    split = evaluate_once(lowered.filter(holds), ["doc_id"], words=F.regexp_extract_all("low", F.lit(WORD), F.lit(0)))
    widths = sorted({window_width(len(template_words(text))) for _, text in templates})
    places = F.expr("flatten(array(" + ", ".join(
        f"transform(sequence(1, greatest(size(words), 1), {w // 2}), s -> named_struct('width', {w}, 'start', s))" for w in widths) + "))")
    windows = (split.select("doc_id", "words", F.inline(places))
               .select("doc_id", "width", "start", F.slice("words", F.col("start"), F.col("width")).alias("words"),
                       F.slice("words", F.col("start") + F.col("width"), WORDS_TO_VERSION).alias("after"))
               .filter(F.arrays_overlap("words", F.array(*map(F.lit, words)))))
    hashed = evaluate_once(windows, ["doc_id", "width", "start", "words", "after"], found=shingles("words"))
    singles = F.array(*[F.xxhash64(F.array(*map(F.lit, template_words(text)))) for _, text in templates if is_single(text)]).cast("array<long>")
    banded = hashed.select("doc_id", "width", "start", "words", "after", "found", F.inline(
        F.concat(bands("found", band_count(templates)), exact_bands(F.array_intersect("found", singles)))))
    # The templates are a fixed list.
    met = banded.join(F.broadcast(template_table(docs.sparkSession, templates)), ["width", "band", "value"])
    share = F.size(F.array_intersect("found", "held")) / F.size("held")
    told = F.lit(True)
    for name, pattern in TELLING_WORDS.items():
        told = F.when(F.col("license") == name, F.concat(F.array_join(F.concat("words", "after"), " "), F.lit(" ")).rlike(pattern)).otherwise(told)
    return (met.filter(share >= LEAST_CONTAINMENT).filter(told)
            .select("doc_id", "license", "start", "template", share.alias("containment")).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.min("start").cast("long").alias("first_word"),
                 F.count_distinct("start", "template").alias("n_windows")))
