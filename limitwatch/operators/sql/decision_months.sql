SELECT acct_decision_id, strftime(decision_date, '%Y-%m') AS des
FROM decision
