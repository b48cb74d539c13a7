WITH listings AS (
    SELECT DISTINCT match_id, player_id, team_id, kickoff FROM lineup_entries JOIN matches USING (match_id)
    WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND kickoff IS NOT NULL
),
moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER career AS moved
    FROM listings WINDOW career AS (PARTITION BY player_id ORDER BY kickoff, match_id, team_id)
),
numbered AS (
    SELECT *, sum(moved::INTEGER) OVER (PARTITION BY player_id ORDER BY kickoff, match_id, team_id)::INTEGER AS spell_no
    FROM moves
)
SELECT player_id, spell_no, team_id, min(kickoff) AS valid_from, max(kickoff) AS last_listed_at,
    lead(min(kickoff)) OVER (PARTITION BY player_id ORDER BY spell_no) AS valid_to, count(*) AS listings
FROM numbered
GROUP BY player_id, spell_no, team_id
