WITH layouts (feed, names) AS (
    VALUES ('base', ['acct_num', 'amount', 'offer_amount']),
           ('call_record', ['acct_num', 'event_date']),
           ('decision', ['acct_num', 'code', 'event_date']),
           ('change_record', ['acct_num', 'amount']),
           ('letter', ['acct_num', 'code', 'language', 'event_date'])
), lines AS (
    SELECT line_id, feed, names,
           [nullif(regexp_replace(piece, '^ +| +$', '', 'g'), '')
            FOR piece IN string_split(coalesce(line_text, ''), ',')] AS fields
    FROM extract_line LEFT JOIN layouts USING (feed)
    WHERE line_no <> 1 AND starts_with(line_text, 'TRAILER,') IS NOT TRUE
), judged AS (
    SELECT line_id, feed,
           fields[list_position(names, 'acct_num')] AS acct_num,
           fields[list_position(names, 'amount')] AS amount,
           fields[list_position(names, 'offer_amount')] AS offer_amount,
           fields[list_position(names, 'code')] AS code,
           fields[list_position(names, 'language')] AS language,
           fields[list_position(names, 'event_date')] AS event_date,
           CASE WHEN names IS NULL THEN 'unknown_feed'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN NOT regexp_full_match(acct_num, '[0-9]{1,18}')
                  OR NOT regexp_full_match(amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                  OR NOT regexp_full_match(offer_amount, '-?[0-9]{1,10}(\.[0-9]{1,2})?')
                  OR NOT regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR event_date < '1900'
                  OR event_date IS NOT NULL AND try_cast(event_date AS DATE) IS NULL
                THEN 'bad_value'
           END AS reject_reason
    FROM lines
)
SELECT line_id, feed, reject_reason,
       if(reject_reason IS NULL, acct_num, NULL)::BIGINT AS acct_num,
       if(reject_reason IS NULL, amount, NULL)::DECIMAL(12, 2) AS amount,
       if(reject_reason IS NULL, offer_amount, NULL)::DECIMAL(12, 2) AS offer_amount,
       if(reject_reason IS NULL, code, NULL) AS code,
       if(reject_reason IS NULL, language, NULL) AS language,
       if(reject_reason IS NULL, event_date, NULL)::DATE AS event_date
FROM judged
