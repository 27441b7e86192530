WITH judged AS (
    SELECT acct_num, credit_limit_after, change_date, c.loaded_at,
           bool_and(credit_limit + offer_amount <> credit_limit_after) AS wrong
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    JOIN change_record c ON account_number = acct_num
    WHERE credit_limit + offer_amount - credit_limit_after IS NOT NULL AND change_date IS NOT NULL
    GROUP BY ALL
), spoiled AS (
    SELECT acct_num, min(change_date) AS first_wrong_date FROM judged WHERE wrong GROUP BY ALL
)
SELECT acct_num, first_wrong_date,
       min(change_date) FILTER (NOT wrong AND change_date >= first_wrong_date) AS corrected_date,
       (corrected_date - first_wrong_date)::INTEGER AS days_to_correct,
       last(credit_limit_after ORDER BY change_date, loaded_at, credit_limit_after)
           AS current_limit,
       last(wrong ORDER BY change_date, loaded_at, credit_limit_after) AS still_wrong
FROM spoiled JOIN judged USING (acct_num)
GROUP BY acct_num, first_wrong_date
