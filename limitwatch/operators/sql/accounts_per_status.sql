SELECT decision_status, count(DISTINCT acct_decision_id) AS n
FROM decision
GROUP BY ALL
