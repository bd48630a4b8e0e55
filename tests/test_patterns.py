"""Lookalikes, groups, yield shifts and declared commissions against brute force over made-up rows."""

import datetime as dt
import json
import random
from itertools import combinations

import numpy as np
import pytest

from stakelake.operators.graph import validator_nomination_rank
from stakelake.operators.lookalikes import nominator_lookalikes, validator_groups_named_together
from stakelake.operators.nominations import nomination_edges
from stakelake.operators.payouts import commission_above_declared, nominator_idle_eras
from stakelake.operators.shifts import SEGMENT, cuts, validator_yield_shifts
from tests.fixtures import TS100, TS101, nominator, raw_df, staker


def chosen_lists():
    """Nominators in families with the same or nearly the same list, short lists and loners."""
    rng = random.Random(4)
    names = [f"V{k:02d}" for k in range(40)]
    lists = {}
    for family in range(8):
        base = rng.sample(names, rng.choice([1, 3, 4, 5, 9, 10, 16]))
        for _ in range(9):
            own = base.copy()
            if rng.random() < 0.5:
                own[rng.randrange(len(own))] = rng.choice(names)
            if rng.random() < 0.3:
                own.append(rng.choice(names))
            lists[f"N{len(lists):02d}"] = rng.sample(own, len(own)) + own[:1]
    return lists | {"N90": [], "N91": ["V01"]}


def test_lookalikes_match_all_pairs(spark):
    lists = chosen_lists()
    rows = [nominator(101, TS101, n, json.dumps({"targets": t})) for n, t in lists.items()]
    rows += [nominator(100, TS100, n, '{"targets":["V01","V02","V03","V04"]}') for n in ("N00", "N01", "N90")]
    sets, expected = {n: frozenset(t) for n, t in lists.items() if t}, []
    for n, own in sets.items():
        others = [o for m, o in sets.items() if m != n]
        near = sum(o != own and 5 * len(o & own) >= 4 * len(o | own) for o in others)
        if near or own in others:
            expected.append((n, len(own), min(m for m, o in sets.items() if o == own), others.count(own), near))
    found = nominator_lookalikes(raw_df(spark, rows + rows[:3]))
    assert sorted(map(tuple, found.collect())) == sorted(expected) and len(expected) > 30


@pytest.mark.parametrize("one_in", [4, 12])
def test_groups_match_all_subsets(spark, one_in):
    lists = chosen_lists()
    rows = [nominator(100 + k, (TS100, TS101)[k], n, json.dumps({"targets": t[::1 - 2 * k]})) for n, t in lists.items() for k in (0, 1)]
    choices = [frozenset(t) for t in lists.values() if t]
    count = lambda group: sum(group <= c for c in choices)
    frequent = {frozenset(g) for c in choices for k in range(3, len(c) + 1) if len(c) < 12 for g in combinations(sorted(c), k)}
    frequent |= {frozenset(g) for a, b in combinations(choices, 2) for g in [a & b] if len(g) > 2} | {c for c in choices if len(c) > 2}
    frequent = {g for g in frequent if one_in * count(g) >= len(choices)}
    expected = [(",".join(sorted(g)), len(g), count(g)) for g in frequent if not any(g < other for other in frequent)]
    found = validator_groups_named_together(raw_df(spark, rows), one_in)
    largest = [r for r in map(tuple, found.collect())]
    assert sorted(largest) == sorted(expected)


def cheapest_division(values):
    """By brute force over all divisions."""
    n, best = len(values), None
    noise = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1))
    for k in range(n // SEGMENT):
        for division in combinations(range(SEGMENT, n - SEGMENT + 1), k):
            parts = np.split(np.array(values), division)
            if min(map(len, parts)) >= SEGMENT:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + k * 3 * noise * np.log(n)
                if best is None or cost < best[0] - 1e-12:
                    best = cost, division
    return best[1]


def test_cuts_are_the_cheapest_division():
    rng = np.random.default_rng(2)
    some = 0
    for _ in range(60):
        n = int(rng.integers(10, 24))
        values = rng.normal(size=n) * 0.01 + np.repeat(rng.choice([0.1, 0.12, 0.2], 4), 6)[:n]
        found = cuts(values)
        assert found == cheapest_division(values) == cuts(values * 1000)
        some += bool(found)
    assert some > 20
    assert cuts(np.full(30, 0.1)) == () and cuts(np.array([0.1] * 4 + [0.9] * 5)) == ()


def test_planted_shift_is_found(spark):
    rows = [(v, era, 0.15 + era % 3 / 1000 - (0.05 if v == "A" and era >= 12 else 0)) for v in "AB" for era in range(20)]
    rows += [("A", 30, None), ("C", 1, 0.1)]
    metrics = spark.createDataFrame(rows, "validator string, era long, validator_effective_staking_apr double")
    [shift] = validator_yield_shifts(metrics).collect()
    assert (shift.validator, shift.shift_era) == ("A", 12)
    assert shift.yield_before == pytest.approx(0.151) and shift.yield_after == pytest.approx(0.101, abs=1e-3)


def test_payouts_meet_the_declaration_in_force(spark):
    at = lambda day, hour=0: dt.datetime(2024, 4, day, hour, tzinfo=dt.timezone.utc)
    declare = lambda ts, c, who="A": dict(staker(1, ts, who, None, c, None), storage="Validators", block_hash=f"{ts}{c}")
    rows = [
        staker(1, at(1), "A", 1.0, 0.5, 10.0),                          # before any declaration
        declare(at(2), 0.1), declare(at(2), 0.2),                      # the higher one holds
        staker(2, at(2), "A", 1.0, 0.3, 10.0),                          # declared at the same moment
        staker(3, at(3), "A", 1.0, 0.9, 10.0), staker(3, at(3, 6), "A", 1.0, 0.2, 20.0),  # only the later snapshot pays
        declare(at(4), None), staker(4, at(5), "A", 1.0, 0.1, 10.0),
        staker(5, at(6), "A", 1.0, 0.1, None), declare(at(7), 0.0), staker(6, at(8), "B", 1.0, 0.1, 5.0),
    ]
    found = commission_above_declared(raw_df(spark, rows)).orderBy("validator", "era").collect()
    assert [(r.validator, r.era, r.charged_commission, r.declared_commission) for r in found] == [
        ("A", 1, 0.5, None), ("A", 2, 0.3, 0.2), ("A", 3, 0.2, 0.2), ("A", 4, 0.1, 0.2), ("B", 6, 0.1, None),
    ]
    assert [r.extra_reward for r in found] == [None, pytest.approx(1.0), 0.0, pytest.approx(-1.0), None]
    with pytest.raises(Exception, match="two payouts with one ts"):
        commission_above_declared(raw_df(spark, [*rows, staker(6, at(8), "B", 1.0, 0.4, 5.0)])).collect()


def test_rank_solves_the_graph(spark):
    """Against a dense solution, with a hub that everyone names and a snapshot of its own."""
    rng, lists = random.Random(6), {}
    for era in (100, 101):
        for k in range(60):
            own = rng.sample([f"V{i}" for i in range(25)], rng.randint(1, 6))
            lists[era, f"N{k}"] = [*own, *own[:1], "HUB"] if k % 10 else ["N1"]  # an id in both roles
    rows = [nominator(era, (TS100, TS101)[era - 100], n, json.dumps({"targets": t})) for (era, n), t in lists.items()]
    rows.append(nominator(100, TS100, "NONE", None))
    found = validator_nomination_rank(nomination_edges(raw_df(spark, rows + rows[:5]))).collect()
    for era in (100, 101):
        links = {(n, t) for (e, n), own in lists.items() if e == era for t in own}
        nodes = sorted({("n", n) for n, _ in links} | {("t", t) for _, t in links})
        at, joined = {node: k for k, node in enumerate(nodes)}, np.zeros((len(nodes), len(nodes)))
        for n, t in links:
            joined[at["n", n], at["t", t]] = joined[at["t", t], at["n", n]] = 1
        exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * joined / joined.sum(axis=0), np.full(len(nodes), 0.15 / len(nodes)))
        assert exact.sum() == pytest.approx(1)
        own = {r.validator: (r.nominators, r.score) for r in found if r.era == era}
        assert own.keys() == {t for _, t in links}
        for t, (n, score) in own.items():
            assert n == joined[at["t", t]].sum() and score == pytest.approx(exact[at["t", t]], rel=3e-4)


def test_rank_is_the_same_in_small_blocks(spark):
    rng = random.Random(8)
    rows = [nominator(100, TS100, f"N{k}", json.dumps({"targets": rng.sample([f"V{i}" for i in range(9)], 3)})) for k in range(40)]
    edges = nomination_edges(raw_df(spark, rows))
    whole, parts = (
        {r.validator: (r.ts, r.nominators, r.score) for r in validator_nomination_rank(edges, block_links=n).collect()}
        for n in (1000, 10)
    )
    assert whole.keys() == parts.keys()
    for validator, (ts, n, score) in whole.items():
        assert parts[validator] == (ts, n, pytest.approx(score))


def test_idle_eras(spark):
    backed = lambda era, who, value=5.0: json.dumps({"total": 9.0, "own": 1.0, "others": [{"who": who, "value": value}]})
    lists = '{"targets":["VALAA1","VALGONE"]}'
    rows = [
        staker(1, TS100, "VALAA1", 9.0, 0.1, 1.0, pv=backed(1, "N1")),
        staker(2, TS101, "VALAA1", None, 0.1, 1.0), staker(2, TS101, "VALBB2", 9.0, 0.1, 1.0, pv=backed(2, "N2", 0.0)),
        *(nominator(1, TS100, n, lists) for n in ("N1", "N2")), *(nominator(2, TS101, n, lists) for n in ("N1", "N2")),
        nominator(2, TS101, "N3", '{"targets":["VALBB2"]}'), nominator(2, TS101, "N4", None),
    ]
    found = nominator_idle_eras(raw_df(spark, rows + rows[:2])).collect()
    assert sorted(map(tuple, found)) == [("N1", 2, 1, 1, 1), ("N2", 2, 2, 1, None), ("N3", 1, 1, 0, None)]
