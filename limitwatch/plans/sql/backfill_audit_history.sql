WITH days AS (
    SELECT loaded_at::DATE AS as_of_date FROM decision
    UNION SELECT loaded_at::DATE FROM letter
    UNION SELECT loaded_at::DATE FROM change_record
), decisions AS (
    SELECT as_of_date, acct_decision_id AS acct_num, decision_status, decision_date
    FROM days JOIN decision ON loaded_at::DATE <= as_of_date
), letters AS (
    SELECT as_of_date, account_number AS acct_num, letter_trigger_date,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM days JOIN letter ON loaded_at::DATE <= as_of_date
), changes AS (
    SELECT as_of_date, account_number AS acct_num, credit_limit_after
    FROM days JOIN change_record ON loaded_at::DATE <= as_of_date
), accounts AS (
    SELECT as_of_date,
           bool_or(decision_status IS NOT NULL) AS is_decided,
           bool_or(decision_status = 'AP') AS is_approved,
           bool_or(decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after)
               AS mismatch,
           count(*) AS report_rows,
           count(*) FILTER (decision_status IS NOT NULL AND letter_trigger_date >= decision_date)
               AS notified_rows,
           bool_or(wrong) AS wrong_letter
    FROM (FROM days, base WHERE acct_num IS NOT NULL)
    LEFT JOIN decisions USING (as_of_date, acct_num)
    LEFT JOIN letters USING (as_of_date, acct_num)
    LEFT JOIN changes USING (as_of_date, acct_num)
    GROUP BY as_of_date, acct_num
)
SELECT as_of_date,
       count(*) FILTER (is_decided) AS decided,
       count(*) FILTER (is_approved) AS approved,
       count(*) FILTER (mismatch) AS mismatch_accounts,
       count(*) FILTER (notified_rows < report_rows) AS missing_letter_accounts,
       count(*) FILTER (wrong_letter) AS wrong_letter_accounts,
       count(*) FILTER (is_decided AND notified_rows = 0) AS unnotified_accounts
FROM days LEFT JOIN accounts USING (as_of_date)
GROUP BY as_of_date
