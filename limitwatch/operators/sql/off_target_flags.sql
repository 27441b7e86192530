SELECT acct_num, if(credit_limit + offer_amount <> credit_limit_after, '1', NULL) AS mismatch_flag
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN change_record ON account_number = acct_num
