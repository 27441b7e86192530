SELECT decision_status AS status,
       count(DISTINCT acct_decision_id) AS number,
       CASE WHEN decision_status IS NOT NULL
            THEN number / (SELECT nullif(count(acct_num), 0) FROM base)
       END AS rate
FROM decision
GROUP BY decision_status
