WITH latest_offers AS (
    SELECT *
    FROM base
    WHERE acct_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acct_num
        ORDER BY offer_date DESC NULLS LAST, credit_limit DESC NULLS LAST,
                 offer_amount DESC NULLS LAST
    ) = 1
), cases AS (
    SELECT DISTINCT acct_num, credit_limit, offer_amount, credit_limit_after, change_date,
           credit_limit + offer_amount - credit_limit_after AS error
    FROM latest_offers
    JOIN decision ON acct_decision_id = acct_num AND decision_status = 'AP'
    JOIN change_record ON account_number = acct_num
    WHERE error IS NOT NULL
)
SELECT CASE credit_limit_after
           WHEN credit_limit THEN 'not_raised'
           WHEN credit_limit + 2 * offer_amount THEN 'raised_twice'
           WHEN offer_amount THEN 'offer_only'
           WHEN 10 * (credit_limit + offer_amount) THEN 'tenfold'
           ELSE if(abs(error) < 1, 'cents', 'other')
       END AS cause,
       count(*) AS cases,
       count(DISTINCT acct_num) AS accounts,
       min(change_date) AS first_date,
       max(change_date) AS last_date,
       sum(abs(error))::DECIMAL(28, 2) AS amount_at_stake
FROM cases
WHERE error <> 0
GROUP BY ALL
