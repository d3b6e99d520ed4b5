"""Match keys, ordered overrides, chains and conflicts."""

from ballotflow.operators import resolve
from ballotflow.plans.dimensions import roster_with_ids

ROSTER = "ordinal long, label string, first_name string, last_name string, party string"
OVERRIDES = "ordinal long, alias string, canonical string"


def _roster(spark):
    rows = [(1, "Helene Marchetti", "Hélène", "Marchetti", "A"), (2, "Hélène Marchetti", "Hélène", "Marchetti", "A"),
            (3, "VILLE EN COMMUN", "Ana", None, None), (4, "lower slate", "Bo", "Li", "B")]
    return roster_with_ids(spark.createDataFrame(rows, ROSTER))


def test_later_entry_wins_and_overrides_apply_in_order(spark):
    overrides = spark.createDataFrame(
        [(1, "X", "VILLE EN COMMUN"), (2, "Y", "X"), (3, "X", "NOPE"), (4, "Z", "X")], OVERRIDES)
    idx = {r.key: r.candidat_id for r in resolve.alias_index(_roster(spark), overrides).collect()}
    assert idx["HELENE MARCHETTI"] == 1 and idx["HÉLÈNE MARCHETTI"] == 2 and idx["HÉLÈNE_MARCHETTI"] == 2
    assert idx["VILLE_EN_COMMUN"] == 3 and idx["LOWER SLATE"] == 4 and idx["BO LI"] == 4
    assert idx["Y"] == 3       # read X while X pointed at the slate
    assert idx["X"] is None    # the later override of X names no key
    assert idx["Z"] is None    # read X after it was cleared


def test_chain_closure_follows_chains_and_stops_on_cycles(spark):
    overrides = spark.createDataFrame(
        [(1, "A", "B"), (2, "B", "VILLE EN COMMUN"), (3, "C", "D"), (4, "D", "C"), (5, "E", "C")], OVERRIDES)
    got = {r.key: (r.candidat_id, r.hops) for r in resolve.alias_chain_closure(_roster(spark), overrides).collect()}
    assert got["A"] == (3, 2) and got["B"] == (3, 1) and got["VILLE EN COMMUN"] == (3, 0)
    assert got["C"] == (None, 2) and got["D"] == (None, 2) and got["E"] == (None, 3)


def test_conflicts_list_claimants(spark):
    overrides = spark.createDataFrame([(1, "HELENE MARCHETTI", "HÉLÈNE MARCHETTI")], OVERRIDES)
    got = {r.key: (list(r.claimants), r.winner) for r in resolve.alias_conflicts(_roster(spark), overrides).collect()}
    assert got["HELENE MARCHETTI"] == ([1, 2], 2)
