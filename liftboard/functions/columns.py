"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale of the fixed-point sums of expected shares: shares are summed as whole
# numbers of 1e-12, so the total does not depend on the order rows are added in.
SHARE_SCALE = 1e12

# Decimals at which scores are compared for ordering; scores equal in exact
# arithmetic can differ in their last bits.
SCORE_DECIMALS = 9


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is 0 or NULL (never an error under ANSI)."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def fixed_point_sum(c: Column | str) -> Column:
    """Order-independent sum of non-negative doubles, exact to 1e-12 per term."""
    scaled = F.round(col(c) * F.lit(SHARE_SCALE)).cast("decimal(20,0)")
    return F.sum(scaled).cast("double") / F.lit(SHARE_SCALE)


def blend(yards: Column | str, tds: Column | str, yards_weight: float | Column) -> Column:
    """Weighted mean of a yards metric and a touchdown metric."""
    w = yards_weight if isinstance(yards_weight, Column) else F.lit(float(yards_weight))
    return w * col(yards) + (1.0 - w) * col(tds)


def score_order(score: str = "net_blended", ids: tuple[str, ...] = ("qb_id", "qb_name")) -> list[Column]:
    """Leaderboard order: score at 9 decimals descending, then the ids ascending."""
    return [F.round(F.col(score), SCORE_DECIMALS).desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ids
    ]


def arg_min(order: list[Column | str], when: Column | None = None) -> Column:
    """Smallest ``struct(order)``; rows where ``when`` is false are skipped.

    Used as a per-group arg-min: the tie-breaking fields come after the
    measure, so the winner is deterministic. Partial aggregation applies.
    """
    s = F.struct(*[col(c) for c in order])
    return F.min(s if when is None else F.when(when, s))


def null_safe_match(a: Column | str, b: Column | str) -> Column:
    """1 when a equals b and neither is NULL, else 0."""
    return F.coalesce(col(a) == col(b), F.lit(False))
