WITH players AS (
    SELECT match_id, unnest(json_keys(doc, '$.content.playerStats')) AS player_key,
        unnest(doc->'$.content.playerStats.*') AS player
    FROM matches
),
stat_groups AS (
    SELECT *, unnest(player->'$.stats[*]') AS stat_group,
        generate_subscripts(json_extract(player, '$.stats[*]'), 1)::INTEGER AS group_no
    FROM players
),
stats AS (
    SELECT *, unnest(json_keys(stat_group, '$.stats')) AS stat_name, unnest(stat_group->'$.stats.*') AS stat
    FROM stat_groups
)
SELECT match_id, player_key, group_no, stat_name, TRY_CAST(player->>'id' AS BIGINT) AS player_id,
    json_value(player, '$.name')->>'$' AS player_name, TRY_CAST(player->>'teamId' AS BIGINT) AS team_id,
    CASE player->>'isGoalkeeper' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_goalkeeper,
    json_value(stat_group, '$.title')->>'$' AS group_title, json_value(stat, '$.key')->>'$' AS stat_key,
    [n FOR n IN [TRY_CAST(stat->>'$.stat.value' AS DOUBLE)] IF isfinite(n)][1] AS stat_value,
    [n FOR n IN [TRY_CAST(stat->>'$.stat.total' AS DOUBLE)] IF isfinite(n)][1] AS stat_total,
    json_value(stat, '$.stat.type')->>'$' AS stat_type
FROM stats WHERE json_type(stat) = 'OBJECT'
