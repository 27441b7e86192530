WITH judged_letter AS (
    SELECT *,
           language = 'French' AND letter_code IN ('AE001', 'RE001')
           OR language = 'English' AND letter_code IN ('AE002', 'RE002') AS wrong
    FROM letter
), shown AS (
    SELECT base.*, decision_status, decision_date, letter_trigger_date, letter_code, language, wrong
    FROM base
    LEFT JOIN decision ON acct_decision_id = acct_num
    LEFT JOIN judged_letter ON account_number = acct_num
), limit_list AS (
    SELECT acct_num,
           if(credit_limit + offer_amount <> credit_limit_after, '1', NULL) AS mismatch_flag
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    LEFT JOIN change_record ON account_number = acct_num
), letter_lists AS (
    SELECT acct_num,
           if(letter_trigger_date IS NULL
              OR date_diff('month', letter_trigger_date, decision_date) > 0,
              '1', NULL) AS missing_letter_flag,
           if(wrong, '1', '0') AS wrong_letter_flag
    FROM shown
    WHERE decision_status IS NOT NULL
)
SELECT shown.* EXCLUDE (wrong), mismatch_flag, timing.missing_letter_flag, wording.wrong_letter_flag
FROM shown
LEFT JOIN limit_list USING (acct_num)
LEFT JOIN letter_lists timing USING (acct_num)
LEFT JOIN letter_lists wording USING (acct_num)
