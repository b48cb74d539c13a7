"""Forecast evaluation metrics for DataFrames with `p_home`, `p_draw`, `p_away`, `predicted` and `actual` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchmart.functions.outcomes import PROBABILITY_COLUMNS

# Clip probabilities to this minimum so log loss stays finite when the actual outcome was assigned zero probability.
MIN_PROBABILITY = 1e-15


def accuracy(prediction_column: str = "predicted") -> Column:
    """Return the fraction of rows where the prediction matches the actual outcome."""
    return F.expr(f"avg(int({prediction_column} = actual))")


def log_loss(prefix: str = "") -> Column:
    """Return the mean negative log probability of the actual outcome, using the columns prefixed with `prefix`."""
    when_clauses = " ".join(
        f"WHEN '{outcome}' THEN {prefix}{column}"
        for outcome, column in PROBABILITY_COLUMNS.items()
    )
    return F.expr(
        f"avg(-ln(greatest(CASE actual {when_clauses} END, {MIN_PROBABILITY})))"
    )


def brier() -> Column:
    """Return the multiclass Brier score: squared errors summed over the three outcomes and averaged over rows."""
    squared_errors = (
        f"pow({column} - int(actual = '{outcome}'), 2)"
        for outcome, column in PROBABILITY_COLUMNS.items()
    )
    return F.expr(f"avg({' + '.join(squared_errors)})")
