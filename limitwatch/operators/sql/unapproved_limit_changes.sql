WITH judged AS (
    SELECT account_number, credit_limit_after, change_date,
           CASE WHEN account_number IS NULL THEN 'no_account'
                WHEN decisions = 0 THEN 'no_decision'
                WHEN approvals = 0 THEN 'not_approved'
                WHEN change_date < first_approval THEN 'before_approval'
           END AS reason,
           EXISTS (SELECT 1 FROM base WHERE acct_num = account_number) AS offered
    FROM change_record, LATERAL (
        SELECT count(decision_status) AS decisions,
               count(*) FILTER (decision_status = 'AP') AS approvals,
               min(decision_date) FILTER (decision_status = 'AP') AS first_approval
        FROM decision
        WHERE acct_decision_id = account_number
    )
)
SELECT * FROM judged WHERE reason IS NOT NULL
