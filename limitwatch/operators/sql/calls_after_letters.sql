WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), followed AS (
    SELECT strftime(letter_trigger_date, '%Y-%m') AS letter_month,
           if(wrong, 'Wrong', 'Correct') AS check_language,
           (SELECT count(*)
            FROM call_record
            WHERE acct_num = account_number
              AND call_date - letter_trigger_date BETWEEN 1 AND 14) AS later_calls
    FROM judged_letter
    WHERE account_number IS NOT NULL AND letter_trigger_date IS NOT NULL
)
SELECT letter_month, check_language,
       count(*) AS letters,
       count(*) FILTER (later_calls > 0) AS letters_with_call,
       sum(later_calls)::BIGINT AS calls,
       letters_with_call / letters AS call_back_rate
FROM followed
GROUP BY letter_month, check_language
