SELECT acct_decision_id, decision_status, decision_date, loaded_at,
       count(*) OVER (PARTITION BY acct_decision_id) AS decision_rows
FROM decision
WHERE acct_decision_id IS NOT NULL AND decision_status IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY acct_decision_id
    ORDER BY decision_date DESC NULLS LAST, loaded_at DESC, decision_status DESC
) = 1
