WITH periods AS (
    SELECT acct_decision_id, decision_date,
           lead(decision_date) OVER (PARTITION BY acct_decision_id ORDER BY decision_date)
               AS next_decision_date
    FROM decision
    WHERE acct_decision_id IS NOT NULL AND decision_date IS NOT NULL AND decision_status IS NOT NULL
    GROUP BY acct_decision_id, decision_date
)
SELECT acct_decision_id, decision_date, next_decision_date,
       count(letter_trigger_date) AS letters,
       min(letter_trigger_date) AS first_letter_date,
       (first_letter_date - decision_date)::INTEGER AS lag_days
FROM periods
LEFT JOIN letter
       ON account_number = acct_decision_id
      AND letter_trigger_date >= decision_date
      AND letter_trigger_date < coalesce(next_decision_date, 'infinity'::DATE)
GROUP BY acct_decision_id, decision_date, next_decision_date
