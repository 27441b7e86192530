SELECT acct_num, credit_limit + offer_amount - credit_limit_after AS mismatch
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN change_record ON account_number = acct_num
