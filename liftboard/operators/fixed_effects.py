"""Passer effects on receivers' rates, net of receiver and season effects.

The model is a weighted least-squares fit: an era-adjusted rate is the sum of a
passer's, a receiver's and a season's effect, and a stint weighs as much as it has
games. Receivers are taken out first: within each receiver's few stints, the means
are subtracted. What is left is one sparse system with an unknown for each passer and
season, stored as rows (a, b, weight) and solved by conjugate gradients. A step is
one join and one grouped sum over that table, for both rates at once. The table is
dealt out once and stays in place; the unknowns, which are far fewer, move to it. They
are never broadcast, so only a few sums reach the driver.

Effects of passers can be compared only if receivers link them, directly or through
other passers. They are therefore centred within each linked group.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard.config import PLACEHOLDER_ID
from liftboard.session import run_dir

RATES = {"ypg": "era_adj_ypg", "tdpg": "era_adj_tdpg"}
TOLERANCE = 1e-9
# Steps without a smaller error after which the fit counts as failed.
PATIENCE = 100
# Parts of the matrix. A step shuffles one sum at most for each unknown and part, so more parts move more data.
PARTS = 32


class _Store:
    """Tables of one fit, each written once, so that no plan is longer than a step."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.folder = run_dir(self.spark, "fixed_effects")

    def __call__(self, rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.folder, name)
        rows.write.parquet(path)
        return self.spark.read.parquet(path)


def receiver_seasons(stints: DataFrame) -> DataFrame:
    """player_id, passer and season nodes, games w, and mean rates, one row for all stints of a passer and receiver in a season.

    Stints with a missing rate or under the placeholder id take no part.
    """
    w = F.col("games_together")
    rated = stints.dropna(subset=list(RATES.values())).where((F.col("player_id") != PLACEHOLDER_ID) & (F.col("qb_id") != PLACEHOLDER_ID))
    means = [(F.sum(w * F.col(r)) / F.sum(w)).alias(k) for k, r in RATES.items()]
    rows = rated.groupBy("player_id", "qb_id", "season").agg(F.sum(w).cast("double").alias("w"), *means)
    return rows.select("player_id", F.concat(F.lit("passer "), "qb_id").alias("passer"), F.concat(F.lit("season "), "season").alias("season"), "w", *RATES)


def normal_equations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The system's matrix as (a, b, weight), and its right side as (a, ypg, tdpg), receivers taken out.

    A receiver adds an entry for each pair of its own seasons with a passer, of which
    a career has a few dozen at most.
    """
    stint = F.struct("passer", "season", "w", *RATES)
    receivers = rows.groupBy("player_id").agg(
        F.collect_list(stint).alias("stints"), F.sum("w").alias("games"), *((F.sum(F.col("w") * F.col(k)) / F.sum("w")).alias(f"mean_{k}") for k in RATES)
    )
    one = receivers.select("games", "stints", *(f"mean_{k}" for k in RATES), F.posexplode("stints").alias("i", "t"))
    two = one.select("games", "i", "t", F.posexplode("stints").alias("j", "u"))
    weight = F.when(F.col("i") == F.col("j"), F.col("t.w")).otherwise(0.0) - F.col("t.w") * F.col("u.w") / F.col("games")
    ends = F.array(*(F.struct(F.col(f"t.{x}").alias("a"), F.col(f"u.{y}").alias("b")) for x in ("passer", "season") for y in ("passer", "season")))
    matrix = two.select(weight.alias("weight"), F.explode(ends).alias("e")).groupBy("e.a", "e.b").agg(F.sum("weight").alias("weight"))
    rest = [(F.col("t.w") * (F.col(f"t.{k}") - F.col(f"mean_{k}"))).alias(k) for k in RATES]
    right = one.select(F.explode(F.array("t.passer", "t.season")).alias("a"), *rest).groupBy("a").agg(*(F.sum(k).alias(k) for k in RATES))
    return matrix, right


def deal_out(matrix: DataFrame) -> DataFrame:
    """The matrix kept on the executors in PARTS parts by ``b``, which joins on ``b`` find in place; the caller frees it."""
    return matrix.repartition(PARTS, "b").sortWithinPartitions("b").persist()


def solve(matrix: DataFrame, right: DataFrame, store: _Store) -> tuple[DataFrame, int]:
    """(a, x_ypg, x_tdpg) with matrix * x = right, and the steps taken; an error tells if it does not get there."""
    size = matrix.where("a = b").select("a", F.greatest("weight", F.lit(1e-12)).alias("d"))
    columns = [c for k in RATES for c in (F.lit(0.0).alias(f"x_{k}"), F.col(k).alias(f"r_{k}"), (F.col(k) / F.col("d")).alias(f"p_{k}"))]
    state = right.join(size.hint("merge"), "a").select("a", "d", *columns)
    first, best, best_step, step = {}, math.inf, 0, 0
    while True:
        # With the search direction p, a step needs matrix * p and these sums.
        state = store(state, f"state-{step}")
        moved = matrix.join(state.select(F.col("a").alias("b"), *(f"p_{k}" for k in RATES)).hint("merge"), "b")
        moved = moved.groupBy("a").agg(*(F.sum(F.col("weight") * F.col(f"p_{k}")).alias(f"q_{k}") for k in RATES))
        state = store(state.join(moved.hint("merge"), "a"), f"moved-{step}")
        r, p, q = ({k: F.col(f"{x}_{k}") for k in RATES} for x in "rpq")
        sums = state.agg(*(
            F.sum(e).alias(f"{name}_{k}") for k in RATES
            for name, e in (("rr", r[k] * r[k] / F.col("d")), ("pq", p[k] * q[k]), ("rq", r[k] * q[k] / F.col("d")), ("qq", q[k] * q[k] / F.col("d")))
        )).first()
        first = first or {k: sums[f"rr_{k}"] or 0.0 for k in RATES}
        error = max((math.sqrt(sums[f"rr_{k}"] / first[k]) if first[k] else 0.0) for k in RATES)
        if error <= TOLERANCE:
            return state.select("a", *(f"x_{k}" for k in RATES)), step
        if error < best:
            best, best_step = error, step
        elif step - best_step > PATIENCE:
            raise ArithmeticError(f"the fit of the passer effects stays at a relative error of {best:.1e} after {step} steps")
        columns = []
        for k in RATES:
            rr, pq, rq, qq = (sums[f"{x}_{k}"] for x in ("rr", "pq", "rq", "qq"))
            done = not first[k] or math.sqrt(rr / first[k]) <= TOLERANCE or pq <= 0
            alpha = 0.0 if done else rr / pq
            beta = 0.0 if done else max(0.0, rr - 2 * alpha * rq + alpha * alpha * qq) / rr
            rest = r[k] - alpha * q[k]
            columns += [(F.col(f"x_{k}") + alpha * p[k]).alias(f"x_{k}"), rest.alias(f"r_{k}"), (rest / F.col("d") + beta * p[k]).alias(f"p_{k}")]
        state, step = state.select("a", "d", *columns), step + 1


def linked_groups(matrix: DataFrame, store: _Store) -> DataFrame:
    """a and linked_group, the first of all passers that shared receivers lead to."""
    links = matrix.where("a like 'passer %' and b like 'passer %'").select("a", "b")
    groups, turn = links.groupBy("a").agg(F.min("b").alias("g")), 0
    while True:
        groups = store(groups, f"groups-{turn}")
        near = links.join(groups.withColumnRenamed("a", "b").hint("merge"), "b").groupBy("a").agg(F.min("g").alias("g"))
        # A group's first passer may have found an earlier one, which halves long ways.
        ahead = near.select(F.col("a").alias("g"), F.col("g").alias("ahead"))
        after = store(near.join(ahead.hint("merge"), "g").select("a", F.least("g", "ahead").alias("g")), f"near-{turn}")
        if groups.join(after.hint("merge"), ["a", "g"], "left_anti").isEmpty():
            return groups.select("a", F.substring("g", len("passer ") + 1, 1 << 30).alias("linked_group"))
        groups, turn = after, turn + 1


def passer_fixed_effects(stints: DataFrame) -> DataFrame:
    """Per passer: seasons with receivers, receivers, games, linked group, both effects, and the steps the fit took.

    An effect is what the passer adds to a receiver's era-adjusted rate, against the
    mean, weighted by games, of the passers in the linked group (named by its first id).
    """
    store = _Store(stints)
    rows = store(receiver_seasons(stints), "rows")
    matrix, right = normal_equations(rows)
    matrix = deal_out(store(matrix, "matrix"))
    try:
        effects, steps = solve(matrix, right, store)
        groups = linked_groups(matrix, store)
    finally:
        matrix.unpersist()
    passers = rows.groupBy("passer").agg(
        F.count(F.lit(1)).alias("receiver_seasons"), F.count_distinct("player_id").alias("receivers"), F.sum("w").cast("long").alias("games")
    )
    found = passers.withColumnRenamed("passer", "a").join(effects, "a").join(groups, "a")
    centres = found.groupBy("linked_group").agg(*((F.sum(F.col("games") * F.col(f"x_{k}")) / F.sum("games")).alias(f"mean_{k}") for k in RATES))
    return found.join(centres, "linked_group").select(
        F.substring("a", len("passer ") + 1, 1 << 30).alias("qb_id"), "receiver_seasons", "receivers", "games", "linked_group",
        *((F.col(f"x_{k}") - F.col(f"mean_{k}")).alias(f"{k}_effect") for k in RATES), F.lit(steps).alias("steps"),
    )
