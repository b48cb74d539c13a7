"""Column expressions for match results and categories.

Null handling intentionally differs between marts; each function documents its own rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDES = ("home", "away")

# Maps each outcome to its probability column, in tie-break order.
PROBABILITY_COLUMNS = {"home_win": "p_home", "draw": "p_draw", "away_win": "p_away"}
OUTCOMES = tuple(PROBABILITY_COLUMNS)

# Minimum rating for each category, in descending order. Lower ratings are "poor".
RATING_CATEGORIES = {"excellent": 7.5, "good": 6.5, "average": 5.5}

WIN_POINTS = 3
DRAW_POINTS = 1


def compare(
    left: str, right: str, if_greater: object, if_equal: object, if_less: object
) -> Column:
    """Compare two columns and return the corresponding value, or null if either column is null."""
    left_col, right_col = F.col(left), F.col(right)
    return (
        F.when(left_col > right_col, if_greater)
        .when(left_col == right_col, if_equal)
        .when(left_col < right_col, if_less)
    )


def match_result() -> Column:
    """Return home_win, draw or away_win from `home_score` and `away_score`, or null if either is null."""
    return compare("home_score", "away_score", *OUTCOMES)


def match_result_or_draw() -> Column:
    """Return `match_result`, defaulting to draw if either score is null."""
    return F.coalesce(match_result(), F.lit("draw"))


def side_result() -> Column:
    """Return win, draw or loss for the row's `side`, defaulting to loss if either score is null."""
    winner = compare("home_score", "away_score", "home", "neither", "away")
    return (
        F.when(winner == F.col("side"), "win")
        .when(winner == "neither", "draw")
        .otherwise("loss")
    )


def stat_advantage(home_value: str, away_value: str) -> Column:
    """Label the side with the higher value, defaulting to tied if either value is null."""
    advantage = compare(
        home_value, away_value, "home_advantage", "tied", "away_advantage"
    )
    return F.coalesce(advantage, F.lit("tied"))


def performance_category(rating: str) -> Column:
    """Bucket a player rating into a category, defaulting to poor if the rating is null."""
    category_exprs = [
        F.when(F.col(rating) >= threshold, name)
        for name, threshold in RATING_CATEGORIES.items()
    ]
    return F.coalesce(*category_exprs, F.lit("poor"))


def points(goals_for: str, goals_against: str) -> Column:
    """Return the league points earned for a result."""
    return compare(goals_for, goals_against, WIN_POINTS, DRAW_POINTS, 0)


def most_likely_label(
    probability_columns: Mapping[str, str] = PROBABILITY_COLUMNS,
) -> Column:
    """Return the label with the highest probability, breaking ties by mapping order."""
    max_probability = F.greatest(*probability_columns.values())
    return F.coalesce(
        *(
            F.when(F.col(column) == max_probability, label)
            for label, column in probability_columns.items()
        )
    )


def own_side_column(suffix: str) -> Column:
    """Select `home_<suffix>` or `away_<suffix>` for the row's `side`."""
    return F.expr(f"if(side = 'home', home_{suffix}, away_{suffix})")


def opponent_side_column(suffix: str) -> Column:
    """Select `home_<suffix>` or `away_<suffix>` for the opponent of the row's `side`."""
    return F.expr(f"if(side = 'home', away_{suffix}, home_{suffix})")


def explode_sides() -> Column:
    """Explode each match row into a home row and an away row."""
    return F.explode(F.lit(list(SIDES)))
