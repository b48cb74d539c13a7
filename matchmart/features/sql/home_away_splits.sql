WITH records AS (
    SELECT team_id, season, venue, count(*) FILTER (side = venue) AS games,
        count(*) FILTER (side = venue AND points = 3) AS wins, count(*) FILTER (side = venue AND points = 1) AS draws,
        count(*) FILTER (side = venue AND points = 0) AS losses, avg(goals_for) FILTER (side = venue) AS scored,
        avg(goals_against) FILTER (side = venue) AS conceded, avg(points) FILTER (side = venue) AS earned
    FROM (SELECT *, unnest(['home', 'away']) AS venue FROM games) GROUP BY ALL
)
SELECT h.team_id, h.season, h.games AS home_games, h.wins AS home_wins, h.draws AS home_draws, h.losses AS home_losses,
    h.scored AS home_avg_goals_for, h.conceded AS home_avg_goals_against, h.earned AS home_avg_points,
    a.games AS away_games, a.wins AS away_wins, a.draws AS away_draws, a.losses AS away_losses,
    a.scored AS away_avg_goals_for, a.conceded AS away_avg_goals_against, a.earned AS away_avg_points
FROM records h JOIN records a ON h.team_id = a.team_id AND h.season IS NOT DISTINCT FROM a.season
WHERE h.venue = 'home' AND a.venue = 'away'
