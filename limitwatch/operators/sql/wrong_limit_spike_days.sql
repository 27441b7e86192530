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
), days AS (
    SELECT change_date, count(*) AS cases, count(*) FILTER (error <> 0) AS wrong_limits
    FROM cases
    WHERE change_date IS NOT NULL
    GROUP BY ALL
)
SELECT today.*,
       today.wrong_limits / today.cases AS wrong_rate,
       earlier.faults / earlier.cases AS baseline_rate,
       coalesce(today.wrong_limits >= 5
                AND today.wrong_limits * earlier.cases > 3 * earlier.faults * today.cases,
                false) AS is_spike
FROM days today, LATERAL (
    SELECT sum(d.cases) AS cases, sum(d.wrong_limits) AS faults
    FROM days d
    WHERE today.change_date - d.change_date BETWEEN 1 AND 28
) earlier
