-- The terms that the jobs' statements are written in, for DuckDB with its time zone set to UTC.
-- json_value gives null for an object or list; the list comprehensions turn NaN and infinities into null.
WITH parsed_landings AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM match_documents
),
split_landings AS (
    SELECT *, doc->'$.general' AS general, doc->'$.header' AS header, doc->'$.content.matchFacts.infoBox' AS info,
        doc->'$.seo.eventJSONLD' AS page
    FROM parsed_landings
),
landings AS (
    SELECT landing_id, source_league_id, source_file, loaded_at, body, doc, general, info,
        TRY_CAST(general->>'matchId' AS BIGINT) AS match_id,
        json_value(general, '$.matchName')->>'$' AS match_name,
        json_value(general, '$.matchRound')->>'$' AS match_round,
        TRY_CAST(general->>'leagueId' AS BIGINT) AS league_id,
        json_value(general, '$.leagueName')->>'$' AS league_name,
        json_value(general, '$.countryCode')->>'$' AS country_code,
        TRY_CAST(general->>'parentLeagueId' AS BIGINT) AS parent_league_id,
        json_value(general, '$.parentLeagueName')->>'$' AS parent_league_name,
        json_value(general, '$.parentLeagueSeason')->>'$' AS season,
        TRY_CAST(general->>'$.homeTeam.id' AS BIGINT) AS home_team_id,
        json_value(general, '$.homeTeam.name')->>'$' AS home_team_name,
        TRY_CAST(general->>'$.awayTeam.id' AS BIGINT) AS away_team_id,
        json_value(general, '$.awayTeam.name')->>'$' AS away_team_name,
        coalesce(TRY_CAST(general->>'matchTimeUTCDate' AS TIMESTAMPTZ),
            TRY_CAST(general->>'matchTimeUTC' AS TIMESTAMPTZ)) AS kickoff,
        TRY_CAST(header->>'$.teams[0].score' AS INTEGER) AS home_score,
        TRY_CAST(header->>'$.teams[1].score' AS INTEGER) AS away_score,
        CASE WHEN home_score > away_score THEN 'home_win' WHEN home_score < away_score THEN 'away_win'
            WHEN home_score = away_score THEN 'draw' END AS result,
        CASE 'true' WHEN (header->>'$.status.finished') THEN 'finished'
            WHEN (header->>'$.status.started') THEN 'started'
            WHEN (header->>'$.status.cancelled') THEN 'cancelled' ELSE 'scheduled' END AS match_status,
        json_value(doc, '$.content.lineup.homeTeam.formation')->>'$' AS home_formation,
        json_value(doc, '$.content.lineup.awayTeam.formation')->>'$' AS away_formation,
        CASE json_type(info, '$.Stadium') WHEN 'VARCHAR' THEN info->>'Stadium'
            ELSE json_value(info, '$.Stadium.name')->>'$' END AS stadium_name,
        coalesce(json_value(page, '$.location.address.addressLocality')->>'$',
            json_value(info, '$.Stadium.city')->>'$') AS stadium_city,
        [n FOR n IN TRY_CAST([page->>'$.location.latitude', page->>'latitude', info->>'$.Stadium.lat'] AS DOUBLE[])
            IF isfinite(n)][1] AS stadium_lat,
        [n FOR n IN TRY_CAST([page->>'$.location.longitude', page->>'longitude', info->>'$.Stadium.long'] AS DOUBLE[])
            IF isfinite(n)][1] AS stadium_lon,
        TRY_CAST(coalesce(info->>'$.Attendance.number', info->>'Attendance') AS INTEGER) AS attendance
    FROM split_landings
),
usable AS (SELECT * FROM landings WHERE match_id IS NOT NULL),
matches AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY loaded_at DESC, landing_id DESC) = 1
),
league_versions AS (
    SELECT DISTINCT league_id, league_name, country_code, parent_league_id, parent_league_name
    FROM matches WHERE league_id IS NOT NULL
),
versioned_matches AS (
    SELECT m.* REPLACE (v.league_name AS league_name, v.parent_league_name AS parent_league_name)
    FROM matches m LEFT JOIN league_versions v ON m.league_id = v.league_id
),
sides AS (
    SELECT *, 'home' AS side, home_team_id AS team_id, home_team_name AS team_name, away_team_id AS opponent_id,
        home_score AS goals_for, away_score AS goals_against, home_formation AS formation
    FROM matches
    UNION ALL
    SELECT *, 'away', away_team_id, away_team_name, home_team_id, away_score, home_score, away_formation FROM matches
),
lineup_lists AS (
    SELECT match_id, side, doc->('$.content.lineup.' || side || 'Team') AS team,
        unnest(['starter', 'sub', 'unavailable']) AS role, unnest(['starters', 'subs', 'unavailable']) AS member
    FROM sides
),
lineup_elements AS (
    SELECT match_id, side, role, TRY_CAST(team->>'id' AS BIGINT) AS team_id,
        json_value(team, '$.name')->>'$' AS team_name, unnest(team->member->'$[*]') AS entry,
        generate_subscripts(json_extract(team->member, '$[*]'), 1)::INTEGER AS entry_no
    FROM lineup_lists
),
lineup_entries AS (
    SELECT *, TRY_CAST(entry->>'id' AS BIGINT) AS player_id, json_value(entry, '$.name')->>'$' AS player_name,
        json_value(entry, '$.firstName')->>'$' AS first_name, json_value(entry, '$.lastName')->>'$' AS last_name,
        json_value(entry, '$.countryCode')->>'$' AS country_code,
        CASE WHEN role = 'starter' THEN TRY_CAST(entry->>'positionId' AS INTEGER) END AS position_id,
        CASE WHEN role != 'unavailable' THEN TRY_CAST(entry->>'usualPlayingPositionId' AS INTEGER) END
            AS usual_position_id,
        CASE WHEN role != 'unavailable' THEN json_value(entry, '$.shirtNumber')->>'$' END AS shirt_number,
        [n FOR n IN [TRY_CAST(entry->>'$.performance.rating' AS DOUBLE)] IF isfinite(n) AND role != 'unavailable'][1]
            AS rating,
        entry->'$.performance.substitutionEvents[*]' AS changes,
        [TRY_CAST(c->>'time' AS INTEGER) FOR c IN changes IF (c->>'type') = 'subIn'][1] AS came_on,
        [TRY_CAST(c->>'time' AS INTEGER) FOR c IN changes IF (c->>'type') = 'subOut'][1] AS went_off,
        CASE WHEN role = 'unavailable' THEN json_value(entry, '$.unavailability.type')->>'$' END AS unavailability_type
    FROM lineup_elements WHERE json_type(entry) = 'OBJECT'
),
periods AS (
    SELECT match_id, unnest(json_keys(doc, '$.content.stats.Periods')) AS period,
        unnest(doc->'$.content.stats.Periods.*') AS content
    FROM matches
),
stat_categories AS (
    SELECT match_id, period, unnest(content->'$.stats[*]') AS category,
        generate_subscripts(json_extract(content, '$.stats[*]'), 1) AS category_no
    FROM periods
),
stat_elements AS (
    SELECT match_id, period, category_no, json_value(category, '$.title')->>'$' AS stat_category,
        unnest(category->'$.stats[*]') AS item, generate_subscripts(json_extract(category, '$.stats[*]'), 1) AS item_no
    FROM stat_categories
),
period_items AS (
    SELECT *, json_value(item, '$.key')->>'$' AS stat_key, json_value(item, '$.title')->>'$' AS stat_name,
        json_value(item, '$.stats[0]')->>'$' AS home_value, json_value(item, '$.stats[1]')->>'$' AS away_value,
        json_value(item, '$.highlighted')->>'$' AS is_highlighted,
        [n FOR n IN [TRY_CAST(home_value AS DOUBLE)] IF isfinite(n)][1] AS home_number,
        [n FOR n IN [TRY_CAST(away_value AS DOUBLE)] IF isfinite(n)][1] AS away_number
    FROM stat_elements WHERE json_type(item) = 'OBJECT' AND (item->>'type') IS DISTINCT FROM 'title'
),
stat_items AS (SELECT * FROM period_items WHERE period = 'All'),
first_items AS (
    SELECT * FROM period_items WHERE stat_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, period, stat_key ORDER BY category_no, item_no) = 1
),
statistics_mart AS (
    SELECT m.match_id, m.kickoff AS match_date, m.league_id, m.league_name, m.home_team_id, h.team_name AS home_team,
        m.away_team_id, a.team_name AS away_team, stat_key, stat_name, home_number AS home_stat_value,
        away_number AS away_stat_value, is_highlighted,
        CASE WHEN home_number > away_number THEN 'home_advantage' WHEN home_number < away_number THEN 'away_advantage'
            ELSE 'tied' END AS stat_advantage,
        m.home_score, m.away_score, coalesce(m.result, 'draw') AS match_result
    FROM stat_items i JOIN versioned_matches m ON i.match_id = m.match_id
    LEFT JOIN sides h ON h.match_id = m.match_id AND h.team_id = m.home_team_id
    LEFT JOIN sides a ON a.match_id = m.match_id AND a.team_id = m.away_team_id
),
player_mart AS (
    SELECT player_id, player_name, first_name, last_name, position_id, usual_position_id, e.country_code, team_id,
        team_name, match_id, match_name, kickoff AS match_date, league_id, league_name, side, role,
        shirt_number, rating,
        CASE WHEN rating >= 7.5 THEN 'excellent' WHEN rating >= 6.5 THEN 'good' WHEN rating >= 5.5 THEN 'average'
            ELSE 'poor' END AS performance_category,
        home_score, away_score,
        CASE result WHEN side || '_win' THEN 'win' WHEN 'draw' THEN 'draw' ELSE 'loss' END AS match_result
    FROM lineup_entries e JOIN versioned_matches USING (match_id)
),
shot_elements AS (
    SELECT match_id, unnest(doc->'$.content.shotmap.shots[*]') AS shot,
        generate_subscripts(json_extract(doc, '$.content.shotmap.shots[*]'), 1)::INTEGER AS shot_no
    FROM matches
),
shots AS (
    SELECT *, TRY_CAST(shot->>'teamId' AS BIGINT) AS team_id, TRY_CAST(shot->>'playerId' AS BIGINT) AS player_id,
        json_value(shot, '$.eventType')->>'$' AS event_type, coalesce((shot->>'isOwnGoal') = 'true', false) AS own_goal,
        [n FOR n IN [TRY_CAST(shot->>'expectedGoals' AS DOUBLE)] IF isfinite(n)][1] AS expected_goals
    FROM shot_elements WHERE json_type(shot) = 'OBJECT'
),
event_elements AS (
    SELECT match_id, unnest(doc->'$.content.matchFacts.events.events[*]') AS event,
        generate_subscripts(json_extract(doc, '$.content.matchFacts.events.events[*]'), 1)::INTEGER AS event_no
    FROM matches
),
match_events AS (
    SELECT *, json_value(event, '$.type')->>'$' AS event_type, json_value(event, '$.card')->>'$' AS card,
        CASE event->>'isHome' WHEN 'true' THEN 'home' WHEN 'false' THEN 'away' END AS side
    FROM event_elements WHERE json_type(event) = 'OBJECT'
),
played AS (
    SELECT * FROM matches
    WHERE match_status = 'finished' AND kickoff IS NOT NULL AND home_team_id != away_team_id
        AND home_score >= 0 AND away_score >= 0
),
games AS (
    SELECT *, CASE WHEN goals_for > goals_against THEN 3 WHEN goals_for = goals_against THEN 1 ELSE 0 END AS points,
        timezone('UTC', kickoff)::DATE AS kickoff_date
    FROM sides WHERE match_id IN (SELECT match_id FROM played)
),
games_with_xg AS (
    SELECT * FROM games LEFT JOIN (
        SELECT match_id, g.team_id,
            coalesce(sum(expected_goals) FILTER (s.team_id = g.team_id AND NOT own_goal), 0) AS xg_for,
            coalesce(sum(expected_goals) FILTER (s.team_id = g.opponent_id AND NOT own_goal), 0) AS xg_against
        FROM games g JOIN shots s USING (match_id) GROUP BY ALL
    ) USING (match_id, team_id)
),
entries AS (
    SELECT DISTINCT *, TRY_CAST(fixture_id AS BIGINT) AS match_id, TRY_CAST(status.utc_time AS TIMESTAMPTZ) AS kickoff,
        coalesce(status.finished, false) AS finished
    FROM fixture_entries WHERE match_id IS NOT NULL
),
fixtures AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, entry_id DESC) = 1
),
page_elements AS (
    SELECT *, unnest(listed) AS e, generate_subscripts(listed, 1)::INTEGER AS entry_no FROM (
        SELECT * EXCLUDE (body), (CASE WHEN json_valid(body) THEN body::JSON END)->'$.fixtures.allMatches[*]' AS listed
        FROM league_pages
    )
),
page_entries AS (
    SELECT fetch_id, entry_no, league_id, season, fetched_at, json_value(e, '$.id')->>'$' AS fixture_id,
        json_value(e, '$.roundName')->>'$' AS round_name,
        json_value(e, '$.home.id')->>'$' AS home_id, json_value(e, '$.home.name')->>'$' AS home_name,
        json_value(e, '$.away.id')->>'$' AS away_id, json_value(e, '$.away.name')->>'$' AS away_name,
        json_value(e, '$.status.utcTime')->>'$' AS utc_time,
        CASE e->>'$.status.started' WHEN 'true' THEN true WHEN 'false' THEN false END AS started,
        CASE e->>'$.status.finished' WHEN 'true' THEN true WHEN 'false' THEN false END AS finished,
        CASE e->>'$.status.cancelled' WHEN 'true' THEN true WHEN 'false' THEN false END AS cancelled,
        json_value(e, '$.status.scoreStr')->>'$' AS score_str
    FROM page_elements WHERE json_type(e) = 'OBJECT'
),
tasks AS (
    SELECT DISTINCT config_file, team_id, team_name, league_id, season
    FROM team_configs, unnest(seasons) AS listed(season) WHERE season IS NOT NULL
),
task_fixtures AS (
    SELECT * FROM tasks JOIN fixtures USING (league_id, season) WHERE team_id::VARCHAR IN (home.id, away.id)
),
valid_forecasts AS (
    SELECT f.*, kickoff, season, result AS actual,
        CASE greatest(p_home, p_draw, p_away) WHEN p_home THEN 'home_win' WHEN p_draw THEN 'draw' ELSE 'away_win' END
            AS predicted
    FROM (SELECT DISTINCT * FROM forecast_log) f JOIN played USING (match_id)
    WHERE p_home BETWEEN 0 AND 1 AND p_draw BETWEEN 0 AND 1 AND p_away BETWEEN 0 AND 1
        AND p_home + p_draw + p_away BETWEEN 0.99 AND 1.01 AND issued_at < kickoff
),
final_forecasts AS (
    SELECT * FROM valid_forecasts
    QUALIFY row_number() OVER (PARTITION BY model_name, match_id ORDER BY issued_at DESC, forecast_id DESC) = 1
)
