SELECT acct_num,
       count(*) AS calls,
       min(call_date) AS first_call_date,
       max(call_date) AS last_call_date,
       first(call_note ORDER BY call_date DESC NULLS LAST, loaded_at DESC, call_note DESC)
           FILTER (call_note IS NOT NULL) AS last_note
FROM call_record
SEMI JOIN base USING (acct_num)
WHERE NOT EXISTS (
    SELECT 1 FROM decision WHERE acct_decision_id = acct_num AND decision_status IS NOT NULL
)
GROUP BY acct_num
