SELECT count(acct_decision_id) AS n
FROM decision
