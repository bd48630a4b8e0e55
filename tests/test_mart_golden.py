"""The mart and its building blocks on two hand-worked eras."""

import math

import pytest

from stakelake.operators.nominations import nomination_edges, validator_nominations
from stakelake.operators.validators import (
    build_mart,
    era_reward_summary,
    staker_rows,
    validator_metrics_normalized,
)
from tests.fixtures import EXPECTED_MART, raw_df, two_eras_rows


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


@pytest.fixture(scope="module")
def raw(spark):
    return raw_df(spark, two_eras_rows())


def test_edges_keep_null_targets_and_repeats(raw):
    edges = nomination_edges(raw).collect()
    assert len(edges) == 13
    assert sum(1 for e in edges if e["target"] is None) == 4
    n2 = sorted(e["target"] for e in edges if e["nominator"] == "N2" and e["era"] == 100)
    assert n2 == ["VALAA1", "VALAA1", "VALCC3"]
    # The walk stops at a null after position 0 ...
    assert [e["target"] for e in edges if e["nominator"] == "N4"] == ["VALDD4"]
    # ... but not at a null at position 0.
    assert sorted(str(e["target"]) for e in edges if e["nominator"] == "N5") == ["None", "VALZZ9"]
    # Extra quotes around an id are removed.
    assert {e["target"] for e in edges if e["nominator"] == "N1" and e["era"] == 101} == {"VALAA1", "VALAA2"}


def test_era_summary_counts_unpaid_validators(raw):
    rows = {r["era"]: r for r in era_reward_summary(staker_rows(raw)).collect()}
    assert (rows[100]["avg_validator_staking_rewards"], rows[100]["total_era_rewards"],
            rows[100]["active_validator_cnt"]) == (3.0, 12.0, 4)
    assert (rows[101]["avg_validator_staking_rewards"], rows[101]["total_era_rewards"],
            rows[101]["active_validator_cnt"]) == (3.0, 6.0, 2)


def test_zero_stake_is_active_without_yield(raw):
    rows = validator_metrics_normalized(staker_rows(raw)).where("era = 101 AND validator = 'VALAA1'").collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["validator_is_active"] is True
    assert r["validator_staking_apr"] is None and r["validator_normalized_staking_apr"] is None


def test_mart_rows(raw):
    got = build_mart(raw).collect()
    assert len(got) == len(EXPECTED_MART)
    key = lambda t: (t[0], t[1] or "")
    got_t = sorted(
        [
            (r["era"], r["validator"], r["validator_is_active"], r["validator_staking_apr"],
             r["validator_effective_staking_apr"], r["validator_normalized_staking_apr"],
             r["nominatorcnt"], r["nominators"])
            for r in got
        ],
        key=key,
    )
    for g, e in zip(got_t, sorted(EXPECTED_MART, key=key)):
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)


def test_nomination_count_law(raw):
    edges = nomination_edges(raw)
    total = validator_nominations(edges).agg({"nominatorcnt": "sum"}).first()[0]
    assert total == edges.count()


def test_mart_is_independent_of_partitioning(spark, raw):
    a = sorted(map(tuple, build_mart(raw).collect()), key=str)
    b = sorted(map(tuple, build_mart(raw.repartition(7)).collect()), key=str)
    assert a == b


def test_malformed_pv_fails(spark):
    # Made-up broken record values.
    for bad in ["{bad", "{'targets':['q']}"]:
        rows = two_eras_rows() + [
            dict(address_ss58="NX", address_pubkey="0xNX", storage="Nominators", section="staking",
                 block_number=100, block_hash="0xb100", ts=two_eras_rows()[0]["ts"], era=100, pv=bad)
        ]
        with pytest.raises(Exception, match="malformed JSON"):
            build_mart(raw_df(spark, rows)).collect()


@pytest.mark.parametrize(
    "pv, expected",
    [
        ('{"targets":[null,null,"z"]}', [None]),
        ('{"targets":"a"}', [None]),
        ('[{"targets":["a"]}]', [None]),
        ('{"targets":[1,{"id":"x"}]}', ["1", "{id:x}"]),
        ('{"targets": ["a", "b"], "submittedIn": 3}', ["a", "b"]),
    ],
)
def test_target_list_shapes(spark, pv, expected):
    from tests.fixtures import TS100, nominator

    edges = nomination_edges(raw_df(spark, [nominator(1, TS100, "N", pv)])).collect()
    assert [e["target"] for e in edges] == expected
