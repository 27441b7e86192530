SELECT acct_num, credit_limit + offer_amount AS should_up_to,
       acct_decision_id, decision_status, credit_limit_after
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN change_record ON account_number = acct_decision_id
