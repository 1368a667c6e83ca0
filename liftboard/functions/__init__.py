"""Column expressions and small per-value helpers."""

from liftboard.functions.columns import (
    SCORE_DECIMALS,
    SHARE_SCALE,
    arg_min,
    blend,
    fixed_point_sum,
    null_safe_match,
    ratio,
    score_order,
    zero_if_null,
)
from liftboard.functions.text import (
    REPORT_FORMAT,
    normalize_name,
    normalize_name_text,
    report_line,
)

__all__ = [
    "REPORT_FORMAT",
    "SCORE_DECIMALS",
    "SHARE_SCALE",
    "arg_min",
    "blend",
    "fixed_point_sum",
    "normalize_name",
    "normalize_name_text",
    "null_safe_match",
    "ratio",
    "report_line",
    "score_order",
    "zero_if_null",
]
