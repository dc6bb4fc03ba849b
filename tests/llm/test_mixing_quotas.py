"""Targets and seats of the source mix, against giving them out step by step."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from seatsense.llm import mixing


def shared_by_weight(sources: list[tuple[str, int, int]]) -> dict[str, Fraction]:
    """Share all sizes by weight; cap at three times a source's size and share the excess again until none is above."""
    rest, open_sources, targets = Fraction(sum(size for _, size, _ in sources)), list(sources), {}
    while open_sources:
        level = rest / sum(weight for *_, weight in open_sources)
        capped = [s for s in open_sources if level * s[2] > 3 * s[1]]
        if not capped:
            return targets | {name: level * weight for name, _, weight in open_sources}
        for name, size, _ in capped:
            targets[name] = Fraction(3 * size)
            rest -= 3 * size
        open_sources = [s for s in open_sources if s not in capped]
    return targets


def test_targets_equal_repeated_sharing(spark):
    rnd = random.Random(9)
    for case in range(4):
        sources = [(f"s{i:02}", rnd.choice([0, 5, 40, 300, 9000]), i % 3 + 1) for i in range(2 + 5 * case)] + [("t", 700, 2)]
        got = mixing.source_targets(spark.createDataFrame(sources, "source string, size long, weight int")).collect()
        want = shared_by_weight(sources)
        assert {r["source"]: r["target"] for r in got} == {s: pytest.approx(float(t)) for s, t in want.items()}


def test_seats_go_to_the_highest_quotients(spark):
    rnd = random.Random(10)
    units, want = [], {}
    for group in range(12):
        votes = {f"u{i:02}": rnd.choice([0, 10, 10, 30, rnd.randrange(1, 2000)]) for i in range(1 + group)} | {"v": 50}
        seats = rnd.choice([0, 1, 7, 60])
        given = dict.fromkeys(votes, 0)
        for _ in range(seats):
            given[min(votes, key=lambda u: (-Fraction(votes[u], 2 * given[u] + 1), u))] += 1
        units += [(group, unit, n, seats) for unit, n in votes.items()]
        want |= {(group, unit): n for unit, n in given.items()}
    table = spark.createDataFrame(units, "in_group int, unit string, votes long, seats long")
    got = mixing.highest_quotients(table, "in_group", "unit", "votes", "seats", "given").collect()
    assert {(r["in_group"], r["unit"]): r["given"] for r in got} == want
