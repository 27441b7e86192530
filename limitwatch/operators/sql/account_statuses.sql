SELECT acct_decision_id, decision_status AS status
FROM decision
