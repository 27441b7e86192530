WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
)
SELECT account_number, if(wrong, 'Wrong', 'Correct') AS check_language
FROM judged_letter
