"""Best lineups against every possible choice of starters on small teams."""

from __future__ import annotations

import random
from itertools import combinations

from draftlens.plans.standings import lineup_points, pick_slot

PLACES = ["QB", "RB", "RB", "WR", "WR", "WR", "TE", "FLEX"]


def allowed(positions: list[str]) -> bool:
    """The players fit the places; those beyond their position's own share the flexible one."""
    over = [p for p in ("RB", "WR", "TE") for _ in range(positions.count(p) - PLACES.count(p))]
    return len(over) <= 1 and positions.count("QB") <= 1 and not set(positions) - set(PLACES)


def test_lineups_equal_every_choice(spark):
    chance = random.Random(4)
    teams = [[(chance.choice(["QB", "RB", "WR", "TE", "TDSP"]), chance.randint(-300, 3000))
              for _ in range(chance.randint(1, 11))] for _ in range(60)]
    rows = [(i, position, points) for i, team in enumerate(teams) for position, points in team]
    found = (spark.createDataFrame(rows, "team int, position string, points long")
             .groupBy("team").agg(lineup_points().alias("best")).collect())
    for team, best in found:
        players = teams[team]
        choices = (c for n in range(min(len(players), len(PLACES)) + 1) for c in combinations(players, n))
        assert best == max(sum(p for _, p in c) for c in choices if allowed([p for p, _ in c]))


def test_snake_order(spark):
    picks = spark.createDataFrame([(p, 3) for p in range(1, 10)], "pick int, num_teams int")
    assert [r[0] for r in picks.select(pick_slot()).collect()] == [1, 2, 3, 3, 2, 1, 1, 2, 3]
