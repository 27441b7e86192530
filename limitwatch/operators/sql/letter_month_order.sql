SELECT acct_num,
       date_diff('month', decision_date, letter_trigger_date) > 0 AS lt,
       date_diff('month', decision_date, letter_trigger_date) >= 0 AS le,
       date_diff('month', decision_date, letter_trigger_date) < 0 AS gt
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN letter ON account_number = acct_num
