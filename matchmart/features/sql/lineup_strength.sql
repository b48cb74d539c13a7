WITH listed AS (
    SELECT match_id, kickoff, g.team_id, side, role, player_id, rating
    FROM lineup_entries JOIN games g USING (match_id, side) WHERE player_id IS NOT NULL
),
match_ratings AS (
    SELECT match_id, kickoff, player_id, avg(rating) AS rating FROM listed WHERE rating IS NOT NULL GROUP BY ALL
),
frames AS (
    SELECT s.match_id, s.team_id, s.side, s.player_id, e.rating
    FROM (SELECT DISTINCT match_id, kickoff, team_id, side, player_id FROM listed WHERE role = 'starter') s
    LEFT JOIN match_ratings e ON e.player_id = s.player_id AND (e.kickoff, e.match_id) < (s.kickoff, s.match_id)
    QUALIFY row_number() OVER (
        PARTITION BY s.match_id, s.side, s.player_id ORDER BY e.kickoff DESC, e.match_id DESC
    ) <= 5
),
priors AS (SELECT match_id, team_id, side, player_id, avg(rating) AS prior_rating FROM frames GROUP BY ALL),
absences AS (
    SELECT match_id, side, count(DISTINCT player_id) AS players FROM listed WHERE role = 'unavailable' GROUP BY ALL
)
SELECT match_id, team_id, side, count(*)::INTEGER AS starters, count(prior_rating)::INTEGER AS rated_starters,
    avg(prior_rating) AS avg_prior_rating, coalesce(players, 0)::INTEGER AS unavailable_players
FROM priors LEFT JOIN absences USING (match_id, side)
GROUP BY ALL
