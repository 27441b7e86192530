WITH cases AS (
    SELECT acct_decision_id, decision_date, decision_status,
           min(letter_trigger_date - decision_date)::INTEGER AS lag
    FROM decision
    LEFT JOIN letter ON account_number = acct_decision_id AND letter_trigger_date >= decision_date
    WHERE acct_decision_id IS NOT NULL AND decision_date IS NOT NULL
      AND decision_status IN ('AP', 'DL')
    GROUP BY ALL
), months AS (
    SELECT decision_status, strftime(decision_date, '%Y-%m') AS decision_month,
           count(*) AS cases, count(lag) AS notified, list(lag ORDER BY lag NULLS LAST) AS lags
    FROM cases
    GROUP BY ALL
)
SELECT * EXCLUDE (lags),
       lags[(notified * 50 + 99) // 100] AS p50_days,
       lags[(notified * 90 + 99) // 100] AS p90_days,
       lags[(notified * 99 + 99) // 100] AS p99_days,
       lags[notified] AS max_days
FROM months
