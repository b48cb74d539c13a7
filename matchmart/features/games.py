"""Read played matches and expand them into games. A game is a played match from one team's perspective.

Matches and a team's games are ordered by kick-off, then match id, across all leagues and seasons.
"Previous" means earlier in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.documents.cursor import Field
from matchmart.documents.records import (
    Projection,
    get_latest_records,
    read_valid_records,
)
from matchmart.functions.outcomes import (
    explode_sides,
    opponent_side_column,
    own_side_column,
    points,
)
from matchmart.operators.timeline import Timeline

GAME_ORDER = ("kickoff", "match_id")
FORM_GAMES = 5

RESULT_FIELDS = (
    "kickoff",
    "home_team_id",
    "away_team_id",
    "home_score",
    "away_score",
    "match_status",
)
IS_PLAYED = (
    "match_status = 'finished' AND kickoff IS NOT NULL AND home_team_id != away_team_id "
    "AND home_score >= 0 AND away_score >= 0"
)


def read_result_records(
    landings: DataFrame, *needs: Projection, **extra: Field
) -> DataFrame:
    """Read valid landing records with the result fields and any additional requested fields."""
    return read_valid_records(landings, *RESULT_FIELDS, *needs, **extra)


def played(records: DataFrame) -> DataFrame:
    """Return each match's latest record if it is finished and has a kick-off, two distinct teams and a valid score."""
    return get_latest_records(records).filter(IS_PLAYED)


def played_matches(
    landings: DataFrame, *needs: Projection, **extra: Field
) -> DataFrame:
    """Read played matches with the result fields and any additional requested fields."""
    return played(read_result_records(landings, *needs, **extra))


def games(matches: DataFrame) -> DataFrame:
    """Explode each match into two rows, adding `side`, `team_id`, `opponent_id`, goals for/against and `points`."""
    team_columns = {
        "team_id": own_side_column("team_id"),
        "opponent_id": opponent_side_column("team_id"),
        "goals_for": own_side_column("score"),
        "goals_against": opponent_side_column("score"),
    }
    sides = matches.withColumn("side", explode_sides()).withColumns(team_columns)
    return sides.withColumn("points", points("goals_for", "goals_against"))


def team_timeline(team_games: DataFrame, *columns: Column | str) -> Timeline:
    """Build a timeline of each team's games, selecting only the partition key, sort columns and `columns`."""
    return Timeline.of(
        team_games.select("team_id", *GAME_ORDER, *columns), ["team_id"], GAME_ORDER
    )


def opponent_value(
    column: Column | str, match_key: tuple[str, ...] = ("match_id",)
) -> Column:
    """Return `column` from the opponent's row of the same match, using a two-row window to avoid a self-join."""
    match_window = Window.partitionBy(*match_key).orderBy("team_id")
    return F.coalesce(
        F.lag(column).over(match_window), F.lead(column).over(match_window)
    )
