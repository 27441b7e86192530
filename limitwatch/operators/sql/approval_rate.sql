SELECT count(*) FILTER (decision_status = 'AP') / nullif(count(acct_decision_id), 0) AS rate
FROM decision
