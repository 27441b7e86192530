WITH accounts (acct_num) AS (
    SELECT acct_num FROM call_record
    UNION SELECT acct_decision_id FROM decision
    UNION SELECT account_number FROM change_record
    UNION SELECT account_number FROM letter
), latest AS (
    SELECT acct_num,
           (SELECT count(*) FROM call_record c WHERE c.acct_num = a.acct_num) AS calls,
           (SELECT last(decision_status
                        ORDER BY decision_date NULLS FIRST, loaded_at, decision_status)
            FROM decision
            WHERE acct_decision_id = acct_num AND decision_status IS NOT NULL) AS decision_status,
           (SELECT last(credit_limit_after
                        ORDER BY change_date NULLS FIRST, loaded_at, credit_limit_after)
            FROM change_record
            WHERE account_number = acct_num AND credit_limit_after IS NOT NULL)
               AS credit_limit_after,
           (SELECT last(letter_code
                        ORDER BY letter_trigger_date NULLS FIRST, loaded_at, letter_code)
            FROM letter
            WHERE account_number = acct_num AND letter_code IS NOT NULL) AS letter_code
    FROM accounts a
    WHERE acct_num IS NOT NULL
)
SELECT *,
       CASE WHEN decision_status IS NULL THEN 'undecided'
            WHEN decision_status = 'AP' AND credit_limit_after IS NULL THEN 'awaiting_change'
            WHEN letter_code IS NULL THEN 'awaiting_letter'
            ELSE 'complete'
       END AS stage
FROM latest
