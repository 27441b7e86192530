SELECT base.*
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
