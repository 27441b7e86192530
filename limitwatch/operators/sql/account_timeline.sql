WITH events (acct_num, event_date, rank, kind, detail) AS (
    SELECT acct_num, offer_date, 1, 'offer', offer_amount::VARCHAR FROM base
    UNION ALL
    SELECT acct_num, call_date, 2, 'call', NULL FROM call_record
    UNION ALL
    SELECT acct_decision_id, decision_date, 3, 'decision', decision_status FROM decision
    UNION ALL
    SELECT account_number, change_date, 4, 'change', credit_limit_after::VARCHAR FROM change_record
    UNION ALL
    SELECT account_number, letter_trigger_date, 5, 'letter', letter_code FROM letter
)
SELECT acct_num,
       (row_number() OVER trail)::INTEGER AS step_no,
       event_date, kind, detail,
       count(*) AS source_rows,
       (event_date - lag(event_date) OVER trail)::INTEGER AS days_since_previous
FROM events
WHERE acct_num IS NOT NULL AND event_date IS NOT NULL
GROUP BY acct_num, event_date, rank, kind, detail
WINDOW trail AS (PARTITION BY acct_num ORDER BY event_date, rank, detail NULLS FIRST)
