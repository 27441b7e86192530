SELECT acct_decision_id, decision_status, decision_date,
       account_number, letter_trigger_date, letter_code, language
FROM decision
LEFT JOIN letter ON account_number = acct_decision_id
