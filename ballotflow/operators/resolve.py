"""Entity resolution: match keys of candidate labels, spelling overrides, lookups.

A roster entry yields up to three upper-case keys (label, label with spaces as
``_``, "FIRST LAST"); a clash goes to the greater ordinal. Overrides then
point an alias key at whatever id another key holds. Both the sequential
reading of overrides and the chain-following reading are resolved by pointer
jumping: each round is one distributed join, and the number of rounds grows
with the logarithm of the longest chain, not with the number of overrides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotflow.functions.text import full_name_key, snake, upper_key
from ballotflow.operators.lineage import cut_lineage

# Pointer-jumping rounds after which lineage is cut with a checkpoint.
CHECKPOINT_EVERY = 3


def roster_keys(roster: DataFrame) -> DataFrame:
    """Every (key, id, ordinal) a roster entry makes; ``roster`` carries ``id``."""
    label = upper_key("label")
    keys = F.array(label, snake(label), full_name_key("first_name", "last_name"))
    return (roster.select("id", "ordinal", F.explode(F.array_distinct(keys)).alias("key"))
            .where(F.col("key").isNotNull()))


def roster_index(roster: DataFrame) -> DataFrame:
    """(key, candidat_id): each key's id, the greater ordinal winning a clash."""
    return roster_keys(roster).groupBy("key").agg(F.max_by("id", "ordinal").alias("candidat_id"))


def _jump_until_resolved(nodes: DataFrame) -> DataFrame:
    """Resolve ``(node, parent, val)`` rows so that each node takes its root's ``val``.

    A null ``parent`` marks a root. Each round replaces a node's parent by its
    grandparent (pointer jumping); the loop stops when no parent is left.
    """
    rounds = 0
    while nodes.where(F.col("parent").isNotNull()).limit(1).count() > 0:
        up = nodes.select(F.col("node").alias("_p"), F.col("parent").alias("_pp"), F.col("val").alias("_pv"))
        nodes = nodes.join(up, F.col("parent") == F.col("_p"), "left").select(
            "node",
            F.when(F.col("parent").isNull(), F.lit(None)).otherwise(F.col("_pp")).alias("parent"),
            F.when(F.col("parent").isNull(), F.col("val"))
             .when(F.col("_pp").isNull(), F.col("_pv")).alias("val"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            nodes = cut_lineage(nodes)
    return nodes


def _has_chain(overrides: DataFrame) -> bool:
    """True when some override reads a key that an earlier override set.

    Checked on the overrides alone, which is far cheaper than resolving.
    """
    a = overrides.select(F.col("canonical").alias("_k"), F.col("ordinal").alias("_o"))
    b = overrides.select(F.col("alias").alias("_k"), F.col("ordinal").alias("_p"))
    return a.join(b, "_k").where(F.col("_p") < F.col("_o")).limit(1).count() > 0


def override_values(index: DataFrame, overrides: DataFrame) -> DataFrame:
    """The id each override sets, applying overrides one by one in ordinal order.

    Override ``o`` reads the id its canonical key holds just before ``o``: the
    value set by the latest earlier override of that key, else the roster
    key's id, else null. Returns (ordinal, alias, candidat_id).
    """
    reads = overrides.select(F.col("canonical").alias("key"), "ordinal", F.lit(0).alias("kind"))
    sets = overrides.select(F.col("alias").alias("key"), "ordinal", F.lit(1).alias("kind"))
    before = Window.partitionBy("key").orderBy("ordinal", "kind").rowsBetween(Window.unboundedPreceding, -1)
    events = reads.unionByName(sets).withColumn(
        "parent", F.last(F.when(F.col("kind") == 1, F.col("ordinal")), ignorenulls=True).over(before))
    reads = events.where(F.col("kind") == 0)
    base = reads.join(index, "key", "left").select(
        F.col("ordinal").alias("node"), "parent",
        F.when(F.col("parent").isNull(), F.col("candidat_id")).alias("val"))
    resolved = _jump_until_resolved(base) if _has_chain(overrides) else base
    return overrides.join(resolved, overrides["ordinal"] == resolved["node"]).select(
        "ordinal", "alias", F.col("val").alias("candidat_id"))


def alias_index(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """(key, candidat_id) after overrides: the last override of an alias wins."""
    base = roster_index(roster)
    set_by = override_values(base, overrides).groupBy(F.col("alias").alias("key")).agg(
        F.max_by("candidat_id", "ordinal").alias("candidat_id"))
    return base.join(set_by, "key", "left_anti").unionByName(set_by)


def alias_conflicts(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """Keys claimed by two or more roster entries or overrides, with the final winner."""
    base = roster_index(roster)
    claims = roster_keys(roster).select("key", F.col("id").alias("claim")).unionByName(
        override_values(base, overrides).select(F.col("alias").alias("key"), F.col("candidat_id").alias("claim")))
    grouped = claims.groupBy("key").agg(
        F.count(F.lit(1)).alias("_claims"),
        F.sort_array(F.collect_set("claim")).alias("claimants"))
    final = alias_index(roster, overrides).withColumnRenamed("candidat_id", "winner")
    return grouped.where(F.col("_claims") >= 2).join(final, "key", "left").select(
        "key", F.col("claimants").cast("array<bigint>"), F.col("winner").cast("long"))


def alias_chain_closure(roster: DataFrame, overrides: DataFrame) -> DataFrame:
    """Follow each alias through chains of overrides to a key no override names.

    The override with the greatest ordinal counts for an alias. The end key's
    roster id is the result (null if no roster entry makes it, or if the chain
    revisits a key). ``hops`` counts overrides followed; 0 for roster-only keys.
    """
    base = roster_index(roster)
    effective = overrides.groupBy("alias").agg(F.max_by("canonical", "ordinal").alias("canonical"))
    keys = base.select("key").unionByName(effective.select(F.col("alias").alias("key"))).distinct()
    targets = effective.select(F.col("canonical").alias("key"))
    nodes_keys = keys.unionByName(targets).distinct()
    nodes = (nodes_keys.join(effective, nodes_keys["key"] == effective["alias"], "left")
             .join(base, "key", "left")
             .select(F.col("key").alias("node"), F.col("canonical").alias("parent"),
                     F.when(F.col("canonical").isNull(), F.col("candidat_id")).alias("val"),
                     F.when(F.col("canonical").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("hops")))
    total = nodes.count()
    rounds = 0
    # Any chain that reaches an end does so within `total` steps; pointer
    # jumping covers 2**rounds steps, so what is left afterwards is a cycle.
    while (1 << rounds) <= total and nodes.where(F.col("parent").isNotNull()).limit(1).count() > 0:
        up = nodes.select(F.col("node").alias("_p"), F.col("parent").alias("_pp"),
                          F.col("val").alias("_pv"), F.col("hops").alias("_ph"))
        nodes = nodes.join(up, F.col("parent") == F.col("_p"), "left").select(
            "node",
            F.when(F.col("parent").isNull(), F.lit(None)).otherwise(F.col("_pp")).alias("parent"),
            F.when(F.col("parent").isNull(), F.col("val")).when(F.col("_pp").isNull(), F.col("_pv")).alias("val"),
            F.when(F.col("parent").isNull(), F.col("hops")).otherwise(F.col("hops") + F.col("_ph")).alias("hops"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            nodes = cut_lineage(nodes)
    cyclic = nodes.where(F.col("parent").isNotNull()).select("node")
    cycle_hops = _cycle_walk_hops(cyclic, effective)
    out = nodes.join(keys.select(F.col("key").alias("node")), "node", "left_semi")
    out = out.join(cycle_hops, "node", "left").select(
        F.col("node").alias("key"),
        F.when(F.col("parent").isNull(), F.col("val")).cast("long").alias("candidat_id"),
        F.coalesce(F.col("cycle_hops"), F.col("hops")).cast("int").alias("hops"))
    return out


def _cycle_walk_hops(starts: DataFrame, effective: DataFrame) -> DataFrame:
    """For keys whose chain loops, the overrides followed until a key repeats.

    Walks one step per round from each start, remembering visited keys; only
    keys caught in a loop take this path, which is empty on most inputs.
    """
    step = effective.select(F.col("alias").alias("_from"), F.col("canonical").alias("_to"))
    walk = starts.select("node", F.array("node").alias("seen"), F.col("node").alias("at"),
                         F.lit(0).alias("n"), F.lit(False).alias("done"))
    rounds = 0
    while walk.where(~F.col("done")).limit(1).count() > 0:
        nxt = walk.join(step, F.col("at") == F.col("_from"), "left")
        revisit = F.array_contains("seen", F.col("_to"))
        walk = nxt.select(
            "node",
            F.when(F.col("done"), F.col("seen")).otherwise(F.array_append("seen", F.col("_to"))).alias("seen"),
            F.when(F.col("done"), F.col("at")).otherwise(F.col("_to")).alias("at"),
            F.when(F.col("done"), F.col("n")).otherwise(F.col("n") + 1).alias("n"),
            (F.col("done") | revisit | F.col("_to").isNull()).alias("done"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            walk = cut_lineage(walk)
    return walk.select("node", F.col("n").alias("cycle_hops"))
