WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
)
SELECT acct_num, decision_status, decision_date, letter_trigger_date, letter_code, language,
       'Wrong' AS check_language
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status IS NOT NULL
JOIN judged_letter ON account_number = acct_num AND wrong
