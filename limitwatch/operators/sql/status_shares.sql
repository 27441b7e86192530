SELECT decision_status AS status,
       CASE WHEN decision_status IS NOT NULL
            THEN count(DISTINCT acct_decision_id) / (SELECT nullif(count(acct_num), 0) FROM base)
       END AS rate
FROM decision
GROUP BY decision_status
