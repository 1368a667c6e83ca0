"""Reference SQL (DuckDB dialect) for the blend-weight sensitivity jobs."""

from __future__ import annotations

from liftboard.config import SWEEP_WEIGHTS
from liftboard.plans.analysis_sql import analysis_stages

_WEIGHTS = ", ".join(f"({float(w)!r}::DOUBLE)" for w in SWEEP_WEIGHTS)

_SWEEP_STAGES = analysis_stages() + f""",
sweep_scores AS (
    SELECT w.yards_weight, b.qb_id, b.qb_name,
           (w.yards_weight * b.elev_ypg_oe + (1.0::DOUBLE - w.yards_weight) * b.elev_tdpg_oe)
         - (w.yards_weight * b.depr_ypg_oe + (1.0::DOUBLE - w.yards_weight) * b.depr_tdpg_oe)
           AS net_blended
    FROM board b, (VALUES {_WEIGHTS}) AS w(yards_weight)
),
sweep AS (
    SELECT yards_weight, qb_id, qb_name, net_blended,
           row_number() OVER (PARTITION BY yards_weight
                              ORDER BY round(net_blended, 9) DESC, qb_id, qb_name) AS rank
    FROM sweep_scores
),
avg_ranks AS (
    SELECT *, avg(rank) OVER (PARTITION BY yards_weight, round(net_blended, 9)) AS avg_rank
    FROM sweep
),
rank_pairs AS (
    SELECT a.yards_weight, a.avg_rank AS x, r.avg_rank AS y
    FROM avg_ranks a
    JOIN avg_ranks r ON a.qb_id = r.qb_id AND a.qb_name = r.qb_name AND r.yards_weight = 0.5
)
"""

BLEND_WEIGHT_SWEEP_SQL = _SWEEP_STAGES + "SELECT * FROM sweep"

BLEND_RANK_STABILITY_SQL = _SWEEP_STAGES + """
SELECT yards_weight,
       round(CASE WHEN stddev_pop(x) * stddev_pop(y) = 0 THEN NULL
                  ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END, 9) + 0.0 AS rho
FROM rank_pairs
GROUP BY yards_weight
"""
