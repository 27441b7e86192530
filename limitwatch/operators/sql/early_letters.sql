SELECT acct_decision_id
FROM decision JOIN letter ON account_number = acct_decision_id
WHERE date_diff('month', letter_trigger_date, decision_date) > 0
