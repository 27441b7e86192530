WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), report AS (
    SELECT base.*, decision_status, decision_date, letter_trigger_date, letter_code, language,
           credit_limit_after,
           if(decision_status = 'AP' AND credit_limit + offer_amount <> credit_limit_after,
              '1', '0') AS mismatch_flag,
           if(decision_status IS NOT NULL AND letter_trigger_date >= decision_date,
              '0', '1') AS missing_letter_flag,
           if(wrong, '1', '0') AS wrong_letter_flag
    FROM base
    LEFT JOIN decision ON acct_decision_id = acct_num
    LEFT JOIN judged_letter ON judged_letter.account_number = acct_num
    LEFT JOIN change_record ON change_record.account_number = acct_num
), decided_letters AS (
    SELECT *, date_diff('month', letter_trigger_date, decision_date) AS months_early
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status IS NOT NULL
    LEFT JOIN judged_letter ON account_number = acct_num
), wrong_limits AS (
    SELECT acct_num
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    JOIN change_record ON account_number = acct_num
    WHERE credit_limit + offer_amount <> credit_limit_after
)
SELECT 'monitoring_report' AS result_name, count(*) AS row_count FROM report
UNION ALL
SELECT 'daily_responders', count(*) FROM (SELECT DISTINCT call_date FROM call_record)
UNION ALL
SELECT 'decision_rates', count(*) FROM (SELECT DISTINCT decision_status FROM decision)
UNION ALL
SELECT 'approval_decline_rates', 1
UNION ALL
SELECT 'limit_mismatches', count(*) FROM wrong_limits
UNION ALL
SELECT 'limit_mismatch_amounts', count(*) FROM wrong_limits
UNION ALL
SELECT 'early_letters', count(*)
FROM decision JOIN letter ON account_number = acct_decision_id
WHERE date_diff('month', letter_trigger_date, decision_date) > 0
UNION ALL
SELECT 'letter_timing_decided', count(*)
FROM decided_letters
WHERE letter_trigger_date IS NULL OR months_early <= 0
UNION ALL
SELECT 'wrong_language_letters', count(*) FROM decided_letters WHERE wrong
