WITH outcomes AS (
    SELECT acct_decision_id, decision_date,
           if(count(DISTINCT decision_status) = 1, min(decision_status), 'BOTH') AS outcome
    FROM decision
    WHERE acct_decision_id IS NOT NULL AND decision_date IS NOT NULL
      AND decision_status IN ('AP', 'DL')
    GROUP BY ALL
)
SELECT *,
       lag(decision_date) OVER days AS previous_date,
       lag(outcome) OVER days AS previous_outcome,
       (decision_date - previous_date)::INTEGER AS days_between
FROM outcomes
WINDOW days AS (PARTITION BY acct_decision_id ORDER BY decision_date)
QUALIFY outcome = 'BOTH' OR outcome <> previous_outcome
