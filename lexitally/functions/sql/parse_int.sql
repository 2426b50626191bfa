WITH fields AS (
    SELECT run_id, line_no, (generate_subscripts(parts, 1) - 1)::INTEGER AS field_no, unnest(parts) AS field
    FROM (SELECT *, string_split(line, chr(9)) AS parts FROM count_lines)
)
SELECT *, CASE WHEN regexp_full_match(field, '[0-9]+') THEN try_cast(field AS INTEGER) END AS num
FROM fields
