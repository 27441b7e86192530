SELECT acct_num
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN letter ON account_number = acct_num
WHERE decision_status IS NOT NULL AND letter_trigger_date IS NULL
