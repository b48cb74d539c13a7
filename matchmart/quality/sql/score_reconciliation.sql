WITH by_events AS (
    SELECT match_id, count(*) FILTER (event_type = 'Goal' AND side = 'home')::INTEGER AS event_home_goals,
        count(*) FILTER (event_type = 'Goal' AND side = 'away')::INTEGER AS event_away_goals
    FROM match_events GROUP BY ALL
),
by_shots AS (
    SELECT match_id,
        count(*) FILTER (event_type = 'Goal' AND side = if(own_goal, 'away', 'home'))::INTEGER AS shot_home_goals,
        count(*) FILTER (event_type = 'Goal' AND side = if(own_goal, 'home', 'away'))::INTEGER AS shot_away_goals
    FROM shots LEFT JOIN games USING (match_id, team_id) GROUP BY ALL
)
SELECT match_id, home_score, away_score, event_home_goals, event_away_goals, shot_home_goals, shot_away_goals,
    event_home_goals = home_score AND event_away_goals = away_score AS events_agree,
    shot_home_goals = home_score AND shot_away_goals = away_score AS shots_agree
FROM played LEFT JOIN by_events USING (match_id) LEFT JOIN by_shots USING (match_id)
WHERE NOT events_agree OR NOT shots_agree
