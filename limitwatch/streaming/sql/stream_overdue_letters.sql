WITH loads AS (SELECT loaded_at FROM decision UNION ALL SELECT loaded_at FROM letter),
unanswered AS (
    SELECT DISTINCT acct_decision_id, decision_status, decision_date,
           ((SELECT max(loaded_at)::DATE FROM loads) - decision_date)::INTEGER AS days_waiting
    FROM decision
    ANTI JOIN letter ON account_number = acct_decision_id AND letter_trigger_date >= decision_date
    WHERE acct_decision_id IS NOT NULL AND decision_status IS NOT NULL
)
SELECT * FROM unanswered WHERE days_waiting > 10
