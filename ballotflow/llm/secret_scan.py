"""Secrets in texts, found through an inverted index of letter trigrams.

Each rule's regular expression is turned into a Boolean query on trigrams that
every match must hold. Postings of those trigrams are intersected per document,
and only the documents that remain are searched with the rule itself. A rule
without a mandatory trigram searches every document.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotflow.jobs.common import scratch_dir
from ballotflow.operators.boundary import evaluate_once


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Token formats that their issuers publish.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
MOST_SPELLINGS = 200


def spellings(op: str, value: object) -> set[str] | None:
    """All strings that one part of an expression can match, or None if there are too many."""
    if op == "LITERAL":
        return {chr(value)}
    if op == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v) for _, v in value}
    if op == "SUBPATTERN":
        return sequence_spellings(value[-1])
    if op == "BRANCH":
        parts = [sequence_spellings(p) for p in value[1]]
        return None if None in parts else set().union(*parts)
    if op == "MAX_REPEAT" and value[1] == 1:
        once = sequence_spellings(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def sequence_spellings(parts: list) -> set[str] | None:
    """All strings that consecutive parts can match, or None if there are too many."""
    found = {""}
    for op, value in parts:
        here = spellings(str(op), value)
        if here is None or len(found) * len(here) > MOST_SPELLINGS:
            return None
        found = {a + b for a, b in itertools.product(found, here)}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds entirely; empty if nothing is mandatory."""
    runs, run = [], {""}
    for op, value in regex_parser.parse(pattern):
        here = spellings(str(op), value)
        if here is None or len(run) * len(here) > MOST_SPELLINGS:
            runs.append(run)
            run = here if here is not None else {""}
        else:
            run = {a + b for a, b in itertools.product(run, here)}
    best = max([*runs, run], key=lambda r: min(map(len, r)))
    clauses = {frozenset(s[i:i + 3].lower() for i in range(len(s) - 2)) for s in best}
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(other < c for other in clauses)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Documents that may match a rule with mandatory trigrams: (doc_id, kinds)."""
    clauses = [(rule.kind, i, clause) for rule in rules for i, clause in enumerate(trigram_query(rule.pattern))]
    grams = sorted({g for _, _, clause in clauses for g in clause})
    lowered = evaluate_once(docs.filter("text IS NOT NULL"), ["doc_id"], low=F.lower("text"))
    postings = lowered.select("doc_id", F.explode(F.array_compact(F.array(
        *[F.when(F.col("low").contains(g), F.lit(g)) for g in grams]))).alias("gram"))
    # Postings of one document come from one task, so they are gathered before they are shuffled.
    held = postings.groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    fits = [F.when(F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(clause))))) == len(clause), F.lit(kind))
            for kind, _, clause in clauses]
    return held.select("doc_id", F.array_distinct(F.array_compact(F.array(*fits))).alias("kinds")).filter("size(kinds) > 0")


def rule_spans(rule: Rule, order: int, searched: Column) -> Column:
    """Matches of one rule as structs of start, order, kind and end, in code points; none where ``searched`` is false.

    The text between matches gives their positions.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    between = F.split(text, rule.pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(f"({rule.pattern})"), F.lit(0))
    value = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("before"), whole.alias("whole"), value.alias("value"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["whole"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= rule.least, F.concat(state["found"], F.array(span)))
                        .otherwise(state["found"]).alias("found"))

    spans = F.aggregate(parts, begin, step, lambda state: state["found"])
    return F.when(searched & text.rlike(rule.pattern), spans).otherwise(begin["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to ``docs``: the secrets of each text, by start, then in the order of ``rules``.

    A span is a struct of start, order, kind and end. Each rule finds its leftmost
    matches that don't overlap and drops those that are too short. A null text has none.
    Repeated rows each get their own spans; an existing column ``spans`` is replaced.
    """
    spark = docs.sparkSession
    target = scratch_dir(spark, "secret-candidates")
    candidates(docs, rules).write.parquet(target)
    found = spark.read.parquet(target).select(F.col("doc_id").alias("candidate_id"), "kinds")
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    spans = [rule_spans(rule, i, F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
                        if rule.kind in indexed else F.lit(True)) for i, rule in enumerate(rules)]
    kept = [c for c in docs.columns if c != "spans"]
    # Documents without an id are candidates too.
    joined = docs.select(*kept).join(found, docs["doc_id"].eqNullSafe(found["candidate_id"]), "left")
    return evaluate_once(joined, kept, spans=F.sort_array(F.flatten(F.array(*spans))))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many secrets of each base kind, a checksum of those, and all spans as text."""
    base = [r.kind for r in BASE_RULES]
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in base]
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(spans_text(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"))


def redact(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping secrets become one. ``n_chars`` follows if present.

    All other columns come through unchanged, whatever their names. Null and empty texts stay as
    they are, repeated rows are masked alike, and an empty table gives an empty result.
    """
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        fresh = F.concat(state["out"], F.substring(
            F.col("text"), state["at"] + 1, span["start"] - state["at"]), F.lit(mask))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    clean = F.aggregate("spans", begin, step, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    # The row travels as one value, so that its columns can't be taken for those of the search.
    found = find_secrets(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    masked = found.select("row", (F.size("spans") > 0).alias("changed"), F.when(F.size("spans") > 0, clean).otherwise(F.col("text")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("changed"), F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])
           if "n_chars" in docs.columns else None}
    return masked.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])
