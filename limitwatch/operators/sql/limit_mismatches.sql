SELECT base.*, credit_limit + offer_amount AS should_up_to, credit_limit_after AS set_limit
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
JOIN change_record ON account_number = acct_num
WHERE should_up_to <> set_limit
