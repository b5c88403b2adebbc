"""Source mixing against a plain award of blocks one by one."""

import random

import pytest

from staffline.llm.mixing import apportion, capped_targets, mix_sources, mixing_job
from staffline.llm.tables import stored
from tests.helpers import data_dir


def award(claims: list[float], seats: int) -> list[int]:
    won = [0] * len(claims)
    for _ in range(seats):
        k = max(range(len(claims)), key=lambda k: (claims[k] / (2 * won[k] + 1), -k))
        won[k] += 1
    return won


@pytest.mark.parametrize("seed", range(4))
def test_quotas_are_those_of_the_highest_quotients(spark, seed):
    made_up = random.Random(seed)
    claims = [[made_up.choice([0, 1, 3, 50, made_up.randint(1, 5000)]) for _ in range(made_up.randint(1, 9))] for _ in range(5)]
    claims = [c if any(c) else [1] for c in claims]
    seats = [made_up.randint(0, 300) for _ in claims]
    rows = [(g, k, float(c), seats[g]) for g, cs in enumerate(claims) for k, c in enumerate(cs)]
    got = apportion(spark.createDataFrame(rows, "g int, k int, c double, n long"), ["g"], ["k"], "c", "n", "quota")
    assert {(r.g, r.k): r.quota for r in got.collect()} == {
        (g, k): q for g, cs in enumerate(claims) for k, q in enumerate(award(cs, seats[g]))}


@pytest.mark.parametrize("seed", range(3))
def test_targets_equal_repeated_resharing(spark, seed):
    made_up = random.Random(seed)
    rows = [(f"s{k}", k % 3 + 1, made_up.choice([0, 5, 100, 3000, 90000])) for k in range(8)] + [(None, 2, 700)]
    total, target, free = sum(r[2] for r in rows), {}, set(range(len(rows)))
    while free:
        rest = total - sum(target.values())
        level = rest / sum(rows[k][1] for k in free)
        full = {k for k in free if level * rows[k][1] >= 3 * rows[k][2]}
        for k in full or free:
            target[k] = 3 * rows[k][2] if full else level * rows[k][1]
        free -= full or free
    got = {r.source: r.target for r in capped_targets(
        spark.createDataFrame(rows, "source string, weight int, source_size long")).collect()}
    assert got == pytest.approx({rows[k][0]: t for k, t in target.items()})


def test_odd_documents_and_clashing_columns(spark):
    rows = [(k, "big", 40 + k % 7, "x") for k in range(3000)] + [(k, "small", 9, "x") for k in range(50)]
    rows += [(None, None, 5, "x")] * 3 + [(7, "big", 47, "x")] * 4 + [(9000, "empty", 0, "x"), (9001, "small", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, shard string")
    weights = spark.createDataFrame([("big", 1), ("small", 1), (None, 1), ("empty", 5)], "source string, weight int")
    found = [mix_sources(stored(d, "t"), weights).collect() for d in (docs, docs.repartition(7))]
    key = lambda r: repr((r.source, r.doc_id, r.size, r.spans))
    assert sorted(map(key, found[0])) == sorted(map(key, found[1])) and len(found[0]) == len(rows)
    taken = {}
    for r in found[0]:
        assert all(0 <= s.start < s.stop <= r.size and 0 < s.times <= 3 for s in r.spans)
        assert all(a.stop <= b.start for a, b in zip(r.spans, r.spans[1:]))
        taken[r.source] = taken.get(r.source, 0) + sum((s.stop - s.start) * s.times for s in r.spans)
    assert taken == pytest.approx({r.source: r.target for r in found[0]}, rel=0.01)
    assert taken["small"] == 3 * 450 and taken[None] == 45 and taken["empty"] == 0


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix_sources(none, spark.createDataFrame([("a", 1)], "source string, weight int")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_meets_its_targets(spark, folder):
    rows = mixing_job(spark, data_dir(folder)).collect()
    by_source, words = {}, 0
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
        words += r["size"]
    assert sum(sum(t) for t in by_source.values()) == pytest.approx(words, rel=0.001)
    for (size, target), taken in by_source.items():
        assert target <= 3 * size and sum(taken) == pytest.approx(target, rel=0.005)
