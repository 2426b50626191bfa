SELECT row_number() OVER (ORDER BY cnt, word) AS row_no, cnt AS freq, word
FROM valid_lines
