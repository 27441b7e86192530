SELECT acct_num AS acc,
       if(letter_trigger_date IS NULL OR date_diff('month', letter_trigger_date, decision_date) > 0,
          '1', NULL) AS missing_letter_flag
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status IS NOT NULL
LEFT JOIN letter ON account_number = acct_num
