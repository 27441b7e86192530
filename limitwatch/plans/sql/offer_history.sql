WITH updates AS (
    SELECT *, if(update_kind = 'upsert', [credit_limit, offer_amount], []) AS terms
    FROM base_update
    WHERE update_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY acct_num, updated_at ORDER BY update_id DESC) = 1
), openings AS (
    SELECT *
    FROM updates
    QUALIFY update_kind = 'upsert'
        AND terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY acct_num ORDER BY updated_at)
)
SELECT acct_num,
       (row_number() OVER (PARTITION BY acct_num ORDER BY updated_at))::INTEGER AS version_no,
       credit_limit, offer_amount,
       updated_at AS valid_from,
       (SELECT min(u.updated_at)
        FROM updates u
        WHERE u.acct_num = o.acct_num AND u.updated_at > o.updated_at
          AND u.terms IS DISTINCT FROM o.terms) AS valid_to
FROM openings o
