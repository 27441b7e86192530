SELECT base.*, decision_status, decision_date, letter_trigger_date, letter_code, language,
       credit_limit_after
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN letter ON letter.account_number = acct_num
LEFT JOIN change_record ON change_record.account_number = acct_num
