WITH numbered AS (
    SELECT *,
           letter_trigger_date - (dense_rank() OVER (
               PARTITION BY account_number, letter_code ORDER BY letter_trigger_date
           ))::INTEGER AS streak
    FROM letter
    WHERE account_number IS NOT NULL AND letter_code IS NOT NULL AND letter_trigger_date IS NOT NULL
), measured AS (
    SELECT *,
           count(DISTINCT letter_trigger_date)
               OVER (PARTITION BY account_number, letter_code, streak) AS streak_days
    FROM numbered
)
SELECT account_number, letter_code,
       count(DISTINCT letter_trigger_date) AS mailing_days,
       count(*) AS letter_rows,
       min(letter_trigger_date) AS first_date,
       max(letter_trigger_date) AS last_date,
       max(streak_days) AS longest_streak
FROM measured
GROUP BY account_number, letter_code
HAVING mailing_days >= 2
