SELECT decision_status AS status,
       count(DISTINCT acct_decision_id) AS number,
       CASE WHEN decision_status IS NOT NULL
            THEN number / nullif(sum(count(acct_decision_id)) OVER (), 0)
       END AS rate
FROM decision
GROUP BY decision_status
