SELECT team_id, count(*) AS games,
    string_agg(CASE points WHEN 3 THEN 'W' WHEN 1 THEN 'D' ELSE 'L' END, '' ORDER BY age DESC)
        FILTER (age <= 5) AS form,
    sum(points) FILTER (age <= 5)::BIGINT AS points, sum(goals_for) FILTER (age <= 5)::BIGINT AS goals_for,
    sum(goals_against) FILTER (age <= 5)::BIGINT AS goals_against,
    max(match_id) FILTER (age = 1) AS last_match_id, max(kickoff) AS last_kickoff
FROM (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY kickoff DESC, match_id DESC) AS age FROM games)
GROUP BY team_id
