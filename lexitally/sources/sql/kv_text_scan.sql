SELECT run_id,
       line_no,
       split_part(line, chr(9), 1) AS kv_key,
       regexp_extract(line, '(?s)\t(.*)', 1) AS kv_value,
       CASE WHEN regexp_full_match(kv_value, '-?[0-9]+') THEN try_cast(kv_value AS BIGINT) END AS num
FROM count_lines
WHERE line IS NOT NULL
