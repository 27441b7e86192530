SELECT decision_status AS status,
       count(DISTINCT acct_decision_id) AS number,
       if(decision_status IS NULL, NULL, (SELECT count(acct_num) FROM base)) AS total_population
FROM decision
GROUP BY decision_status
