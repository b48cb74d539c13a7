WITH form AS (
    SELECT match_id, kickoff, team_id, opponent_id, side, result, (count(*) OVER five)::INTEGER AS games,
        avg(points) OVER five AS earned, avg(goals_for) OVER five AS scored, avg(goals_against) OVER five AS conceded,
        avg(xg_for) OVER five AS created, avg(xg_against) OVER five AS allowed,
        avg(points) OVER (
            PARTITION BY team_id, side ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
        ) AS at_venue,
        (kickoff_date - max(kickoff_date) OVER five)::INTEGER AS rest
    FROM games_with_xg
    WINDOW five AS (PARTITION BY team_id ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
features AS (
    SELECT f.*, avg(o.earned) OVER (
        PARTITION BY f.team_id ORDER BY f.kickoff, f.match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    ) AS opposition
    FROM form f JOIN form o ON o.match_id = f.match_id AND o.team_id = f.opponent_id
)
SELECT match_id, h.kickoff, h.team_id AS home_team_id, a.team_id AS away_team_id,
    h.games AS home_games, h.earned AS home_points, h.scored AS home_goals_for, h.conceded AS home_goals_against,
    h.created AS home_xg_for, h.allowed AS home_xg_against, h.opposition AS home_opponent_points,
    h.at_venue AS home_venue_points, h.rest AS home_rest_days,
    a.games AS away_games, a.earned AS away_points, a.scored AS away_goals_for, a.conceded AS away_goals_against,
    a.created AS away_xg_for, a.allowed AS away_xg_against, a.opposition AS away_opponent_points,
    a.at_venue AS away_venue_points, a.rest AS away_rest_days, h.result AS label
FROM features h JOIN features a USING (match_id)
WHERE h.side = 'home' AND a.side = 'away'
