WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
)
SELECT base.*, decision_status, decision_date, letter_trigger_date, letter_code, language,
       credit_limit_after,
       if(decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after,
          '1', '0') AS mismatch_flag,
       if(decision_status IS NOT NULL AND letter_trigger_date >= decision_date,
          '0', '1') AS missing_letter_flag,
       if(wrong, '1', '0') AS wrong_letter_flag
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
LEFT JOIN judged_letter ON judged_letter.account_number = acct_num
LEFT JOIN change_record ON change_record.account_number = acct_num
