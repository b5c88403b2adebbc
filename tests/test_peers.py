"""Nearest colleagues against a comparison of all pairs."""

import random

import pytest

from staffline.operators import peers
from staffline.plans import pay_peers
from tests.helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_pay_against_peers_matches_sql_statement(spark, folder):
    base = data_dir(folder)
    assert_same_rows(pay_peers.pay_against_peers_job(spark, base), duck(base), pay_peers.PAY_AGAINST_PEERS_SQL)


@pytest.mark.parametrize("leaf,spread", [(5, 20), (16, 100_000), (256, 3)])
def test_neighbours_equal_brute_force(spark, leaf, spread):
    made_up = random.Random(leaf)
    value = lambda: made_up.choice([None, made_up.randint(-spread, spread), made_up.randint(-spread, spread)])
    rows = [(k * 7 % 1009, made_up.choice([1, 1, 1, 2, 3, None]), made_up.randint(0, 99), value(), value(), value()) for k in range(900)]

    def nearest(a):
        found = []
        for b in rows:
            gaps = [(x - y) ** 2 for x, y in zip(a[3:], b[3:]) if None not in (x, y)]
            if gaps and a is not b and a[1] is not None and a[1] == b[1]:
                found.append((sum(gaps) * 12 // len(gaps), b[0], b[2]))
        best = sorted(found)[:7]
        return len(best), sum(b[2] for b in best) if best else None

    frame = spark.createDataFrame(rows, "id long, peer_group long, amount long, x long, y long, z long")
    got = {r.id: (r.peers, r.peer_total) for r in peers.nearest_totals(frame, ["x", "y", "z"], 7, leaf).collect()}
    assert got == {a[0]: nearest(a) for a in rows}
    assert peers.nearest_totals(frame.limit(0), ["x", "y", "z"]).count() == 0
