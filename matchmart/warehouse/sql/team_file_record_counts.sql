SELECT file_name,
    TRY_CAST(regexp_extract(file_name[strpos(file_name, '/') + 1:], '^([^_]*)_', 1) AS BIGINT) AS file_id,
    json_array_length(content)::BIGINT AS record_count
FROM team_files WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'ARRAY' END
