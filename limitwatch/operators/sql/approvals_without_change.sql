SELECT acct_num,
       min(decision_date) AS first_approval_date,
       max(credit_limit + offer_amount) AS should_up_to,
       (SELECT count(*) FROM change_record WHERE account_number = acct_num) AS blank_changes
FROM base
JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
WHERE NOT EXISTS (
    SELECT 1 FROM change_record WHERE account_number = acct_num AND credit_limit_after IS NOT NULL
)
GROUP BY acct_num
