SELECT match_id, m.landing_id, m.source_file, m.loaded_at, min(u.loaded_at) AS first_loaded_at, count(*) AS landings,
    count(DISTINCT u.source_file) AS source_files, count(DISTINCT u.body) AS distinct_bodies
FROM matches m JOIN usable u USING (match_id)
GROUP BY ALL
