SELECT acct_num, (decision_date - letter_trigger_date)::INTEGER AS n_days
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN letter ON account_number = acct_num
