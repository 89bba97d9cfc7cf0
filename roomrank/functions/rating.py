"""Elo formulas as native Column expressions (they stay inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A number becomes a literal, a string names a column, a Column passes through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def expected_score(rating_a, rating_b, divisor=400.0) -> Column:
    """Win probability of a against b: 1 / (1 + 10^((Rb - Ra) / D)).

    Written with a single power so that huge gaps saturate at 1.0 or 0.0
    instead of turning into inf / inf = NaN.
    """
    a, b, d = as_column(rating_a), as_column(rating_b), as_column(divisor)
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (b - a) / d))


def pair_change(won, expected, k=32.0) -> Column:
    """One pairwise Elo change: K * (S - E), S being 1 for a win and 0 otherwise."""
    s = F.when(as_column(won), F.lit(1.0)).otherwise(F.lit(0.0))
    return as_column(k) * (s - as_column(expected))
