WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
)
SELECT account_number, letter_code, language, letter_trigger_date,
       letter_code[1:2] || if(language = 'French', '002', '001') AS right_code
FROM judged_letter SEMI JOIN base ON acct_num = account_number
WHERE wrong
