"""Column expressions shared by the operators (all JVM-side built-ins)."""

from halftime.functions.columns import (
    economy,
    fail_rows,
    fixed_decimals,
    legal_ball,
    normalise_text_columns,
    null_if_token,
    require_not_null,
    safe_ratio,
    season_year,
    verdict,
)

__all__ = [
    "economy",
    "fail_rows",
    "fixed_decimals",
    "legal_ball",
    "normalise_text_columns",
    "null_if_token",
    "require_not_null",
    "safe_ratio",
    "season_year",
    "verdict",
]
