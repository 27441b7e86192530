WITH winners AS (
    SELECT *
    FROM base_update
    WHERE update_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY acct_num ORDER BY updated_at DESC, update_id DESC) = 1
), latest_offers AS (
    SELECT *
    FROM base
    WHERE acct_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY acct_num
        ORDER BY offer_date DESC NULLS LAST, credit_limit DESC NULLS LAST,
                 offer_amount DESC NULLS LAST
    ) = 1
)
SELECT acct_num, credit_limit, offer_amount, update_id AS last_update_id
FROM winners
WHERE update_kind = 'upsert'
UNION ALL
SELECT acct_num, credit_limit, offer_amount, NULL
FROM latest_offers ANTI JOIN winners USING (acct_num)
