WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
)
SELECT acct_num AS acc, if(wrong, '1', '0') AS wrong_letter_flag
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status IS NOT NULL
LEFT JOIN judged_letter ON account_number = acct_num
