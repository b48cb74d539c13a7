SELECT league_id, league_name, country_code, parent_league_id, parent_league_name,
    (SELECT count(*) FROM league_versions v WHERE v.league_id = m.league_id) AS versions,
    count(*) OVER league AS matches, min(kickoff) OVER league AS first_kickoff, max(kickoff) OVER league AS last_kickoff
FROM matches m WHERE league_id IS NOT NULL
WINDOW league AS (PARTITION BY league_id)
QUALIFY row_number() OVER (league ORDER BY kickoff DESC NULLS LAST, match_id DESC) = 1
