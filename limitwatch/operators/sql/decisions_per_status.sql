SELECT decision_status, count(acct_decision_id) AS n
FROM decision
GROUP BY ALL
