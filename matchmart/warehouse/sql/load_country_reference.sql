WITH split_lines AS (
    SELECT line_no, csv_line, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS written
    FROM country_lines WHERE line_no > (SELECT min(line_no) FROM country_lines)
),
records AS (
    SELECT line_no, [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN written] AS fields
    FROM split_lines WHERE len(written) = 4 AND array_to_string(written, ',') = csv_line
)
SELECT line_no, fields[1] AS country_code, fields[2] AS country_name, fields[3] AS confederation,
    TRY_CAST(fields[4] AS INTEGER) AS member_since
FROM records
