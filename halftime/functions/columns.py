"""Column expressions with the exact null and arithmetic rules the jobs need.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halftime.config import MISSING_TOKENS, TEAM1_WINS, TEAM2_WINS


def null_if_token(c: Column) -> Column:
    """Null when the text equals a missing-value token exactly, else unchanged."""
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def normalise_text_columns(df: DataFrame, columns=None) -> DataFrame:
    """Apply :func:`null_if_token` to every string column (or to ``columns``).

    Rows, column order and types are kept; non-text columns are untouched.
    """
    text = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)
    ]
    if not text:
        return df
    return df.withColumns({name: null_if_token(F.col(name)) for name in text})


def season_year(c: Column) -> Column:
    """Integer value of the first run of four ASCII digits ('2007/08' -> 2007).

    A value without such a run stops the job with an error instead of
    yielding null.
    """
    digits = F.regexp_extract(c, "([0-9]{4})", 1)
    return F.when(
        digits.isNull() | (digits == ""),
        F.raise_error(F.concat(F.lit("season without a four-digit year: "), F.coalesce(c, F.lit("<null>")))),
    ).otherwise(digits.cast("int"))


def require_not_null(c: Column, message: str) -> Column:
    """Pass ``c`` through, failing the job when a value is null."""
    return F.when(c.isNull(), F.raise_error(F.lit(message))).otherwise(c)


def legal_ball(extras_type: Column) -> Column:
    """True unless the ball is a wide or a no-ball; a ball without extras is legal."""
    return F.coalesce(~extras_type.isin("wides", "noballs"), F.lit(True))


def economy(runs: Column, balls: Column) -> Column:
    """Runs conceded per six balls as a double.

    Zero balls give +Infinity when runs were conceded and NaN otherwise, so the
    job never fails on a zero division.
    """
    r = runs.cast("double")
    b = balls.cast("double")
    return F.when(
        b == 0,
        F.when(r > 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
    ).otherwise(r / (b / F.lit(6.0)))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def fixed_decimals(x: Column, digits: int) -> Column:
    """Text of a value in [0, 1] with exactly ``digits`` decimals.

    Rounding is half-to-even on the exact binary value of the double.
    """
    return F.format_number(x, digits)


def verdict(prediction: Column) -> Column:
    """'Team 1 Wins' for class 1, 'Team 2 Wins' otherwise."""
    return F.when(prediction == 1, F.lit(TEAM1_WINS)).otherwise(F.lit(TEAM2_WINS))


def fail_rows(df: DataFrame, problems: list[tuple[Column, str]]) -> DataFrame:
    """Stop the job when a row meets one of the ``(bad_condition, message)``
    checks; otherwise return the rows unchanged.

    The check is a filter, so it runs even when later steps do not use the
    checked columns (a projection holding the check could be pruned).
    """
    verdict_col = F.lit(True)
    for bad, message in reversed(problems):
        verdict_col = F.when(F.coalesce(bad, F.lit(False)), F.raise_error(F.lit(message))).otherwise(verdict_col)
    return df.filter(verdict_col)
