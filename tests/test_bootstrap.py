"""Bootstrap intervals: exact recomputation in pandas and the Poisson(1) draw."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from compare import data_dir
from liftboard.operators import inference as I
from liftboard.plans import inference_jobs as IJ
from liftboard.plans.leaderboard_jobs import analysis


def test_poisson_draw_has_unit_mean_and_variance(spark):
    n = 200_000
    draws = spark.range(n).select(
        I.poisson_one(I.uniform_hash("id", F.lit(3), seed=11)).alias("k")
    ).toPandas()["k"]
    assert abs(draws.mean() - 1.0) < 0.01
    assert abs(draws.var() - 1.0) < 0.02
    assert abs((draws == 0).mean() - math.exp(-1.0)) < 0.005


def test_replicate_scores_match_pandas_recomputation(spark):
    a = analysis(spark, data_dir("sf0.001"))
    pairs = a.pairs
    reps = 30
    got = I.bootstrap_scores(pairs, replicates=reps, seed=7).toPandas()

    p = pairs.toPandas()
    draws = (
        pairs.select("player_id").distinct()
        .select("player_id", F.explode(F.sequence(F.lit(0), F.lit(reps - 1))).alias("replicate"))
        .select("player_id", "replicate",
                I.poisson_one(I.uniform_hash("player_id", "replicate", seed=7)).alias("k"))
        .toPandas()
    )
    m = p.merge(draws, on="player_id")
    for c in ("ypg_career_high", "tdpg_career_high", "ypg_career_low", "tdpg_career_low",
              "expected_share_seasons"):
        m[c] = m[c].astype(float) * m["k"]
    s = m.groupby(["qb_id", "qb_name", "replicate"], as_index=False).agg(
        receivers=("k", "sum"), hy=("ypg_career_high", "sum"), ht=("tdpg_career_high", "sum"),
        ly=("ypg_career_low", "sum"), lt=("tdpg_career_low", "sum"), e=("expected_share_seasons", "sum"),
    )
    e = s["e"].where(s["e"] != 0)
    s["want"] = 0.5 * s["hy"] / e + 0.5 * s["ht"] / e - (0.5 * s["ly"] / e + 0.5 * s["lt"] / e)

    both = s.merge(got, on=["qb_id", "qb_name", "replicate"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert np.allclose(both["receivers_x"], both["receivers_y"])
    assert np.allclose(both["want"], both["net_blended"].astype(float), equal_nan=True)


def test_intervals_cover_every_leaderboard_passer(spark):
    folder = data_dir("sf0.001")
    out = IJ.bootstrap_score_intervals(spark, folder).toPandas()
    board = analysis(spark, folder).board.select("qb_id").toPandas()
    assert sorted(out["qb_id"]) == sorted(board["qb_id"])
    scored = out[out["replicates"] > 0]
    assert (scored["ci_low"] <= scored["boot_mean"] + 1e-12).all()
    assert (scored["boot_mean"] <= scored["ci_high"] + 1e-12).all()
    assert pd.api.types.is_integer_dtype(out["replicates"])
