"""Properties that hold for any input: ranks are a permutation of 1..n in sort order,
and scoring identities hold on every row."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from draftlens import jobs
from draftlens.operators.ranking import bucketed_row_number

ROWS = st.lists(st.tuples(st.sampled_from([1, 2, None]),
                          st.one_of(st.none(), st.integers(0, 50).map(lambda v: v / 10))),
                max_size=60)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_bucketed_rank_is_the_sorted_position(spark, rows):
    data = [(g, v, f"n{i:03d}") for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g int, v double, name string")
    got = {r["name"]: r["rn"] for r in bucketed_row_number(
        df, ["g"], [F.col("v").asc_nulls_last(), F.col("name")], F.col("v"), "rn",
        nulls_last=True).collect()}
    groups = defaultdict(list)
    for g, v, name in data:
        groups[g].append((v is None, v or 0.0, name))
    want = {name: i for members in groups.values()
            for i, (_, _, name) in enumerate(sorted(members), start=1)}
    assert got == want


def test_scoring_identities(spark, data_dir):
    root = str(data_dir / "sf0.01")
    for r in jobs.run_game_box_score(spark, root).collect():
        assert round(r["full_ppr"] - r["half_ppr"], 6) == r["catches"] / 2
        assert r["fum_lost"] >= 0 and r["attempts"] >= 0
    ranks = defaultdict(list)
    for r in jobs.run_season_results(spark, root).collect():
        ranks[r["position"]].append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in ranks.values())
