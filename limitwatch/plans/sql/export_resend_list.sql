WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), owed AS (
    SELECT account_number,
           letter_code[1:2] || if(language = 'French', '002', '001') AS resend_code,
           language,
           max(letter_trigger_date) AS last_wrong_date
    FROM judged_letter
    WHERE wrong AND account_number IS NOT NULL AND letter_trigger_date IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM owed
WHERE NOT EXISTS (
    SELECT 1
    FROM letter
    WHERE letter.account_number = owed.account_number
      AND letter_code = resend_code AND letter_trigger_date >= last_wrong_date
)
