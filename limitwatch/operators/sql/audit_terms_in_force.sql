WITH changes AS (
    SELECT account_number, change_date, credit_limit_after,
           (SELECT {id: update_id, kind: update_kind, target: credit_limit + offer_amount}
            FROM base_update
            WHERE acct_num = account_number AND update_kind IN ('upsert', 'delete')
              AND updated_at::DATE <= change_date
            ORDER BY updated_at DESC, update_id DESC
            LIMIT 1) AS correction,
           (SELECT {target: credit_limit + offer_amount}
            FROM base
            WHERE acct_num = account_number AND (offer_date <= change_date) IS NOT FALSE
            ORDER BY offer_date DESC NULLS LAST, credit_limit DESC NULLS LAST,
                     offer_amount DESC NULLS LAST
            LIMIT 1) AS offer
    FROM change_record
    WHERE change_date IS NOT NULL AND credit_limit_after IS NOT NULL
      AND account_number IN (SELECT acct_decision_id FROM decision WHERE decision_status = 'AP')
)
SELECT account_number, change_date, credit_limit_after, correction.id AS update_id,
       CASE WHEN correction IS NULL THEN offer.target
            WHEN correction.kind = 'upsert' THEN correction.target
       END AS should_up_to,
       should_up_to - credit_limit_after AS mismatch,
       CASE WHEN correction IS NULL AND offer IS NULL THEN 'no_offer'
            WHEN correction.kind = 'delete' THEN 'withdrawn'
            WHEN mismatch IS NULL THEN 'unknown'
            WHEN mismatch = 0 THEN 'right'
            ELSE 'wrong'
       END AS verdict
FROM changes
