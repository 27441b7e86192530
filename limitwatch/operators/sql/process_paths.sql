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
), firsts AS (
    SELECT acct_num, rank, kind, min(event_date) AS first_date
    FROM events
    WHERE acct_num IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
), paths AS (
    SELECT string_agg(kind, '>' ORDER BY first_date, rank) AS path,
           (max(first_date) - min(first_date))::INTEGER AS duration
    FROM firsts
    GROUP BY acct_num
)
SELECT path,
       count(*) AS accounts,
       count(*) / (SELECT count(*) FROM paths) AS share,
       list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_days
FROM paths
GROUP BY path
