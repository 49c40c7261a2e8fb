"""Lookalike users, compared with every pair of user and segment."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import sqrt

import pytest

from tallyho.operators import lookalikes


@pytest.mark.parametrize("cells", [4_000_000, 90, 1])
def test_the_most_similar_users_outside_each_segment(spark, monkeypatch, cells):
    monkeypatch.setattr(lookalikes, "CELLS", cells)
    numbers = random.Random(6)
    rows = [(f"u{numbers.randrange(40):02}", numbers.choices(range(12), k=numbers.randrange(9))) for _ in range(70)]
    rows += [("twin1", [1, 1, 2]), ("twin2", [2, 1, 1]), ("alone", [99]), ("none", [])]
    members = {(f"u{numbers.randrange(40):02}", segment) for segment in (3, 4, 9) for _ in range(6)} & {(u, s) for u, _ in rows for s in (3, 4, 9)}
    mixes = defaultdict(Counter)
    for user, actions in rows:
        mixes[user].update(actions)
    unit = lambda mix: {a: n / sqrt(sum(m * m for m in mix.values())) for a, n in mix.items()}
    mixes = {user: unit(mix) for user, mix in mixes.items() if mix}
    expected = []
    for segment in (3, 4, 9):
        profile = Counter()
        for user in {u for u, s in members if s == segment}:
            profile.update(mixes.get(user, {}))
        profile = unit(profile)
        scores = {u: round(sum(w * profile.get(a, 0) for a, w in mix.items()), 9) for u, mix in mixes.items() if (u, segment) not in members}
        ranked = sorted((-score, user) for user, score in scores.items() if score > 0)[:5]
        expected += [(segment, rank, user, -score) for rank, (score, user) in enumerate(ranked, 1)]
    decoded = spark.createDataFrame(rows, "user_id STRING, actions ARRAY<BIGINT>")
    table = spark.createDataFrame([*members, *members], "user_id STRING, segment_id BIGINT")
    found = sorted(tuple(r) for r in lookalikes.lookalikes(decoded, table, k=5).collect())
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected], abs=2e-9)
    assert lookalikes.lookalikes(decoded, table.limit(0)).count() == 0
