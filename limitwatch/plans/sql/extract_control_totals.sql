WITH lines AS (
    SELECT *,
           starts_with(line_text, 'TRAILER,') IS TRUE AS is_trailer,
           count(*) OVER (PARTITION BY file_name, line_no) AS uses
    FROM extract_line
), files AS (
    SELECT file_name,
           count(*) FILTER (NOT is_trailer AND line_no <> 1) AS data_lines,
           last(line_text[9:] ORDER BY line_no, line_id) FILTER (is_trailer) AS declared,
           greatest(max(line_no), 0) - count(DISTINCT line_no) FILTER (line_no >= 1)
               AS skipped_numbers,
           count(DISTINCT line_no) FILTER (uses > 1) AS repeated_numbers
    FROM lines
    GROUP BY file_name
)
SELECT file_name, data_lines,
       if(regexp_full_match(declared, '[0-9]{1,18}'), declared, NULL)::BIGINT AS declared_lines,
       skipped_numbers, repeated_numbers,
       CASE WHEN declared_lines IS NULL THEN 'bad_trailer'
            WHEN declared_lines <> data_lines THEN 'count_differs'
            WHEN skipped_numbers > 0 OR repeated_numbers > 0 THEN 'bad_numbering'
            ELSE 'ok'
       END AS verdict
FROM files
