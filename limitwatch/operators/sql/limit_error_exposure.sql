WITH cases AS (
    SELECT DISTINCT acct_num, credit_limit, offer_amount, credit_limit_after, change_date,
           credit_limit + offer_amount - credit_limit_after AS error
    FROM base
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    JOIN change_record ON account_number = acct_num
    WHERE error IS NOT NULL
)
SELECT strftime(change_date, '%Y-%m') AS change_month,
       count(*) AS cases,
       count(*) FILTER (error > 0) AS too_low,
       count(*) FILTER (error < 0) AS too_high,
       sum(credit_limit_after - credit_limit)::DECIMAL(28, 2) AS granted,
       sum(greatest(error, 0))::DECIMAL(28, 2) AS shortfall,
       sum(greatest(-error, 0))::DECIMAL(28, 2) AS excess
FROM cases
GROUP BY ALL
