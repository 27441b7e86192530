WITH layouts (feed, width, amount_fields, date_field) AS (
    VALUES ('base', 3, [2, 3], NULL), ('decision', 3, [], 3), ('change_record', 2, [2], NULL),
           ('letter', 4, [], 4)
), lines AS (
    SELECT *, starts_with(line_text, 'TRAILER,') IS TRUE AS is_trailer,
           [nullif(regexp_replace(piece, '^ +| +$', '', 'g'), '')
            FOR piece IN string_split(coalesce(line_text, ''), ',')] AS fields
    FROM extract_line
), files AS (
    SELECT file_name,
           (try_cast(regexp_extract(last(line_text ORDER BY line_no, line_id) FILTER (is_trailer),
                                    '^TRAILER,([0-9]{1,18})$', 1) AS BIGINT)
                = count(*) FILTER (NOT is_trailer AND line_no <> 1)
            AND greatest(max(line_no), 0) = count(*) FILTER (line_no > 0)
            AND count(DISTINCT line_no) = count(*)
           ) IS TRUE AS admitted
    FROM lines
    GROUP BY file_name
), accepted AS MATERIALIZED (
    SELECT line_id, feed, admitted, fields, try_cast(fields[1] AS BIGINT) AS acct_num
    FROM lines JOIN layouts USING (feed) JOIN files USING (file_name)
    WHERE line_no <> 1 AND NOT is_trailer AND len(fields) = width
      AND (regexp_full_match(fields[1], '[0-9]{1,18}')
           AND list_bool_and([regexp_full_match(fields[n], '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                              FOR n IN amount_fields])
           AND regexp_full_match(fields[date_field], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND fields[date_field] >= '1900'
           AND (fields[date_field] IS NULL OR try_cast(fields[date_field] AS DATE) IS NOT NULL)
          ) IS NOT FALSE
), loaded AS (
    FROM accepted WHERE admitted
)
SELECT b.line_id AS base_line_id, d.line_id AS decision_line_id, l.line_id AS letter_line_id,
       c.line_id AS change_line_id, b.acct_num,
       b.fields[2]::DECIMAL(12, 2) AS credit_limit, b.fields[3]::DECIMAL(12, 2) AS offer_amount,
       d.fields[2] AS decision_status, d.fields[3]::DATE AS decision_date,
       l.fields[4]::DATE AS letter_trigger_date, l.fields[2] AS letter_code,
       l.fields[3] AS language, c.fields[2]::DECIMAL(12, 2) AS credit_limit_after,
       if(decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after,
          '1', '0') AS mismatch_flag,
       if(decision_status IS NOT NULL AND letter_trigger_date >= decision_date,
          '0', '1') AS missing_letter_flag,
       if(language = 'French' AND letter_code IN ('AE001', 'RE001')
          OR language = 'English' AND letter_code IN ('AE002', 'RE002'),
          '1', '0') AS wrong_letter_flag,
       EXISTS (FROM accepted held WHERE NOT held.admitted AND held.acct_num = b.acct_num)
           AS provisional
FROM (FROM loaded WHERE feed = 'base') b
LEFT JOIN (FROM loaded WHERE feed = 'decision') d ON d.acct_num = b.acct_num
LEFT JOIN (FROM loaded WHERE feed = 'letter') l ON l.acct_num = b.acct_num
LEFT JOIN (FROM loaded WHERE feed = 'change_record') c ON c.acct_num = b.acct_num
