WITH winners AS (
    SELECT *
    FROM file_changes
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT lower(spelling) AS word, count(*) AS cnt, count(DISTINCT file_path) AS n_files
FROM (SELECT file_path, unnest(regexp_extract_all(body, '[a-zA-Z0-9]+')) AS spelling FROM winners WHERE NOT is_deleted)
GROUP BY word
