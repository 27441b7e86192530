SELECT acct_num, credit_limit, offer_amount, decision_status, credit_limit_after,
       credit_limit + offer_amount - credit_limit_after AS mismatch
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
JOIN change_record ON account_number = acct_num
WHERE mismatch <> 0
