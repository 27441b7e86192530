WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), runs AS (
    SELECT *, unnest([TIMESTAMP '2024-07-01', TIMESTAMP 'infinity']) AS cutoff
    FROM base
    WHERE acct_num IS NOT NULL
), findings AS (
    SELECT acct_num, cutoff,
           bool_or((decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after)
                   IS TRUE) AS mismatch,
           bool_or((decision_status IS NOT NULL AND letter_trigger_date >= decision_date)
                   IS NOT TRUE) AS missing_letter,
           bool_or(wrong IS TRUE) AS wrong_letter
    FROM runs
    LEFT JOIN decision d ON d.acct_decision_id = acct_num AND d.loaded_at < cutoff
    LEFT JOIN judged_letter l ON l.account_number = acct_num AND l.loaded_at < cutoff
    LEFT JOIN change_record c ON c.account_number = acct_num AND c.loaded_at < cutoff
    GROUP BY ALL
)
SELECT acct_num, fault, if(arg_max(found, cutoff), 'raised', 'cleared') AS direction
FROM findings UNPIVOT (found FOR fault IN (mismatch, missing_letter, wrong_letter))
GROUP BY acct_num, fault
HAVING count(DISTINCT found) = 2
