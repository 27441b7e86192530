SELECT decision_status,
       count(DISTINCT acct_decision_id) AS n_decided,
       count(DISTINCT acct_num) AS n_offered
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
GROUP BY ALL
