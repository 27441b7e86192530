WITH latest_offers AS (
    SELECT *
    FROM base
    WHERE acct_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acct_num
        ORDER BY offer_date DESC NULLS LAST, credit_limit DESC NULLS LAST,
                 offer_amount DESC NULLS LAST
    ) = 1
)
SELECT acct_num, offer_date, offer_amount, credit_limit + offer_amount AS should_up_to
FROM latest_offers
ANTI JOIN call_record USING (acct_num)
ANTI JOIN decision ON acct_decision_id = acct_num
WHERE offer_date IS NOT NULL AND credit_limit IS NOT NULL AND offer_amount > 0
