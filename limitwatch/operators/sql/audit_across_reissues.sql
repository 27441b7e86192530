WITH RECURSIVE walks (retired, reached, visited) AS (
    SELECT old_account_number, new_account_number, [old_account_number] FROM account_reissue
    UNION ALL
    SELECT retired, new_account_number, list_append(visited, reached)
    FROM walks JOIN account_reissue ON old_account_number = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT retired, reached AS current_account_number, len(visited)::INTEGER AS hops
    FROM walks ANTI JOIN account_reissue ON old_account_number = reached
), b AS (
    SELECT coalesce(current_account_number, acct_num) AS holder, credit_limit, offer_amount
    FROM base LEFT JOIN ends ON retired = acct_num
), d AS (
    SELECT coalesce(current_account_number, acct_decision_id) AS holder,
           decision_status, decision_date
    FROM decision LEFT JOIN ends ON retired = acct_decision_id
), judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), l AS (
    SELECT coalesce(current_account_number, account_number) AS holder, letter_trigger_date, wrong
    FROM judged_letter LEFT JOIN ends ON retired = account_number
), c AS (
    SELECT coalesce(current_account_number, account_number) AS holder, credit_limit_after
    FROM change_record LEFT JOIN ends ON retired = account_number
)
SELECT b.holder AS acct_num,
       (SELECT count(*) FROM b own WHERE own.holder = b.holder) AS offers,
       (SELECT count(*) FROM d own WHERE own.holder = b.holder) AS decisions,
       (SELECT count(*) FROM l own WHERE own.holder = b.holder) AS letters,
       (SELECT count(*) FROM c own WHERE own.holder = b.holder) AS changes,
       bool_or((decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after)
               IS TRUE) AS any_mismatch,
       bool_or((decision_status IS NOT NULL AND letter_trigger_date >= decision_date)
               IS NOT TRUE) AS any_missing_letter,
       bool_or(wrong IS TRUE) AS any_wrong_letter,
       bool_and((decision_status IS NOT NULL AND letter_trigger_date >= decision_date)
                IS NOT TRUE) AS never_notified
FROM b
LEFT JOIN d USING (holder)
LEFT JOIN l USING (holder)
LEFT JOIN c USING (holder)
WHERE b.holder IS NOT NULL
GROUP BY b.holder
