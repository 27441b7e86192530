SELECT acct_num, decision_status, letter_code,
       strftime(decision_date, '%Y-%m') AS des,
       strftime(letter_trigger_date, '%Y-%m') AS trig
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN letter ON account_number = acct_num
WHERE trig IS NULL OR trig >= des
