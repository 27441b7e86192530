WITH errors AS (
    SELECT segment, acct_num, credit_limit + offer_amount - credit_limit_after AS mismatch
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    JOIN change_record ON account_number = acct_num
    WHERE mismatch <> 0
    QUALIFY row_number()
        OVER (PARTITION BY segment, acct_num ORDER BY abs(mismatch) DESC, mismatch DESC) = 1
)
SELECT segment,
       (row_number() OVER (PARTITION BY segment ORDER BY abs(mismatch) DESC, acct_num))::INTEGER
           AS error_rank,
       acct_num, mismatch
FROM errors
QUALIFY error_rank <= 20
