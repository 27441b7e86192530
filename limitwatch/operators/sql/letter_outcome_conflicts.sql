WITH days AS (
    SELECT acct_decision_id, decision_date, list(DISTINCT decision_status) AS statuses
    FROM decision
    WHERE decision_status IN ('AP', 'DL') AND decision_date IS NOT NULL
    GROUP BY ALL
)
SELECT account_number, letter_code, letter_trigger_date, decision_date,
       statuses[1] AS decision_status
FROM letter
ASOF JOIN days ON account_number = acct_decision_id AND letter_trigger_date >= decision_date
WHERE letter_code IN ('AE001', 'AE002') AND NOT list_contains(statuses, 'AP')
   OR letter_code IN ('RE001', 'RE002') AND NOT list_contains(statuses, 'DL')
