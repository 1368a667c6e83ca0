"""Fixed effects against a direct least-squares solution, and laws of the switch effects and career halves."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from compare import data_dir, duck
from liftboard.operators.fixed_effects import passer_fixed_effects
from liftboard.operators.significance import TESTS, at_least, correct_for_many
from liftboard.operators.switches import switch_effects
from liftboard.plans import inference_jobs as IJ
from liftboard.plans.analysis import analyze
from liftboard.plans.analysis_sql import analysis_stages
from liftboard.plans.leaderboard_jobs import analysis
from liftboard.plans.sensitivity_jobs import game_minimum_reliability, leaderboard_per_setting, settings_pool_sizes

STINTS = "season int, qb_id string, player_id string, games_together long, era_adj_ypg double, era_adj_tdpg double"


def test_effects_equal_a_direct_solution(spark):
    # Made-up stints; two sets of passers share no receiver.
    rng, rows = random.Random(3), []
    for player in range(60):
        passers = [f"q{rng.randrange(6) + 6 * (player % 2)}" for _ in range(3)]
        for season in range(2010, 2010 + rng.randint(1, 6)):
            rows.append((season, rng.choice(passers), f"p{player}", rng.randint(6, 16), rng.random() * 2, rng.random()))
    odd = [(2010, "q1", "p1", 9, None, 1.0), (2011, "00-0000000", "p1", 9, 5.0, 5.0), (2011, "q1", "00-0000000", 9, 5.0, 5.0)]
    got = {r.qb_id: r for r in passer_fixed_effects(spark.createDataFrame(rows + odd, STINTS)).collect()}

    names = sorted({(kind, r[k]) for r in rows for kind, k in (("q", 1), ("p", 2), ("s", 0))}, key=str)
    design, w = np.zeros((len(rows), len(names))), np.sqrt([r[3] for r in rows])
    for i, r in enumerate(rows):
        for key in (("q", r[1]), ("p", r[2]), ("s", r[0])):
            design[i, names.index(key)] = 1
    assert sorted(got) == sorted(n for k, n in names if k == "q") and {r.linked_group for r in got.values()} == {"q0", "q10"}
    for column, field in ((4, "ypg_effect"), (5, "tdpg_effect")):
        x = np.linalg.lstsq(design * w[:, None], np.array([r[column] for r in rows]) * w, rcond=None)[0]
        for group in ("q0", "q10"):
            own = [q for q in got if got[q].linked_group == group]
            effects = np.array([x[names.index(("q", q))] for q in own])
            effects -= np.average(effects, weights=[got[q].games for q in own])
            assert np.allclose(effects, [got[q][field] for q in own], atol=1e-7)


def test_switches_balance_and_ignore_the_level_of_a_season(spark):
    a = analysis(spark, data_dir("sf0.001"))
    doubled = a.weekly.withColumn("receiving_yards", F.expr("if(season = 2015, 2, 1) * receiving_yards"))
    one, two = ([(r.qb_id, r.arrivals, r.departures, *(x and round(x, 9) for x in (r.arrival_ypg_change, r.departure_ypg_change)))
                 for r in switch_effects(q).orderBy("qb_id").collect()] for q in (a.qualifying, analyze(doubled).qualifying))
    assert one == two and sum(r[1] for r in one) == sum(r[2] for r in one) > 0


def test_halves_add_up_to_the_leaderboard(spark):
    folder = data_dir("sf0.001")
    columns = ["ypg_highs", "tdpg_highs", "ypg_lows", "tdpg_lows", "expected_seasons"]
    sums = IJ.passer_era_splits(spark, folder).groupBy("qb_id", "qb_name").agg(*(F.sum(c).alias(c) for c in columns))
    got = {(r.qb_id, r.qb_name): [round(r[c], 9) for c in columns] for r in sums.collect()}
    want = {(r.qb_id, r.qb_name): [round(r[c], 9) for c in columns] for r in analysis(spark, folder).board.collect()}
    assert got == want and got


def test_settings_in_one_plan_equal_separate_runs(spark):
    folder = data_dir("sf0.001")
    con, boards, sizes = duck(folder), {}, {}
    for r in con.execute("SELECT * FROM run_settings").fetchdf().to_dict("records"):
        keys = ("min_games", "min_starts", "min_receivers", "min_qbs", "yards_weight", "first_season", "last_season")
        sql = analysis_stages(**{k: r[k] for k in keys})
        boards[r["setting_name"]] = [(i, name, round(x, 9)) for i, name, x in con.execute(sql + "SELECT qb_id, qb_name, net_blended FROM ranked ORDER BY rank").fetchall()]
        sizes[r["setting_name"]] = con.execute(sql + "SELECT count(*), coalesce(sum(qualifying_receivers), 0) FROM board").fetchone()
    got = {}
    for r in leaderboard_per_setting(spark, folder).orderBy("setting_name", "rank").collect():
        got.setdefault(r.setting_name, []).append((r.qb_id, r.qb_name, round(r.net_blended, 9)))
    assert got == {k: v for k, v in boards.items() if v}
    assert {r.setting_name: (r.qbs, r.pairs) for r in settings_pool_sizes(spark, folder).collect()} == sizes


HALF_SCORES = """,
numbered AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.qb_id, p.qb_name ORDER BY player_id, player_display_name, position) % 2 AS half
    FROM pairs p JOIN board b ON p.qb_id = b.qb_id AND p.qb_name = b.qb_name
),
halves AS (
    SELECT qb_id, qb_name, half,
           sum(ypg_career_high + tdpg_career_high - ypg_career_low - tdpg_career_low) / sum(expected_share_seasons) / 2 AS net
    FROM numbered GROUP BY qb_id, qb_name, half
)
SELECT (SELECT count(*) FROM board), (SELECT coalesce(sum(qualifying_receivers), 0) FROM board), corr(a.net, b.net)
FROM halves a JOIN halves b ON a.qb_id = b.qb_id AND a.qb_name = b.qb_name AND a.half = 1 AND b.half = 0
"""


def test_reliability_of_each_minimum(spark):
    folder = data_dir("sf0.01")
    con = duck(folder)
    got = {r.min_games: r for r in game_minimum_reliability(spark, folder).collect()}
    assert sorted(got) == list(range(1, 13))
    for m in (1, 6, 12):
        qbs, pairs, reliability = con.execute(analysis_stages(min_games=m) + HALF_SCORES).fetchone()
        assert (got[m].qbs, got[m].pairs) == (qbs, pairs)
        known = reliability is not None and not np.isnan(reliability)
        assert (got[m].reliability is not None) == known and (not known or abs(got[m].reliability - reliability) < 1e-9)


def test_chance_of_as_many_events():
    chances = [0.5, 0.1, 1.0, 0.3]
    for k, got in enumerate(at_least(np.array(chances))):
        ways = (w for w in itertools.product((0, 1), repeat=4) if sum(w) >= k)
        assert math.isclose(got, sum(math.prod(p if x else 1 - p for x, p in zip(w, chances)) for w in ways))


def corrected(ps):
    return [min(p * len(ps) / sum(x <= p for x in ps) for p in ps if p >= own) for own in ps]


def test_correction_over_many_partitions(spark):
    # Made-up probabilities, many of them equal.
    rows = [(k, "ab"[k % 2], (k * 37 % 60) / 61 ** (1 + k % 3)) for k in range(400)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.id: r.q for r in correct_for_many(spark.createDataFrame(rows, "id int, test string, p double"), "test", "p").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for test in "ab":
        own = [r for r in rows if r[1] == test]
        assert np.allclose([got[r[0]] for r in own], corrected([r[2] for r in own]), rtol=1e-12)


def test_significance_of_the_leaderboard(spark):
    folder = data_dir("sf0.01")
    a, got = analysis(spark, folder), IJ.passer_lift_significance(spark, folder).collect()
    pairs = {}
    for r in a.pairs.collect():
        pairs.setdefault((r.qb_id, r.qb_name), []).append(r)
    assert {(r.qb_id, r.qb_name, r.net_blended) for r in got} == {(r.qb_id, r.qb_name, r.net_blended) for r in a.board.collect()}
    for test, flag in TESTS.items():
        ps = [at_least(np.array([x.expected_share_seasons for x in own]))[sum(x[flag] for x in own)] for own in (pairs[r.qb_id, r.qb_name] for r in got)]
        assert np.allclose([r[f"{test}_p"] for r in got], ps) and np.allclose([r[f"{test}_q"] for r in got], corrected(ps))
        assert all(r[f"{test}_p"] <= r[f"{test}_q"] <= 1 for r in got)
