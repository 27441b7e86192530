WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), days AS (
    SELECT letter_trigger_date, count(*) AS letters, count(*) FILTER (wrong) AS wrong_letters
    FROM judged_letter
    WHERE letter_trigger_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       today.wrong_letters / today.letters AS wrong_rate,
       earlier.faults / earlier.cases AS baseline_rate,
       coalesce(today.wrong_letters >= 5
                AND today.wrong_letters * earlier.cases > 3 * earlier.faults * today.letters,
                false) AS is_spike
FROM days today, LATERAL (
    SELECT sum(d.letters) AS cases, sum(d.wrong_letters) AS faults
    FROM days d
    WHERE today.letter_trigger_date - d.letter_trigger_date BETWEEN 1 AND 28
) earlier
