SELECT decision_status,
       count(DISTINCT acct_decision_id) AS number,
       number / nullif(count(DISTINCT acct_num), 0) AS rate
FROM base
LEFT JOIN decision ON acct_decision_id = acct_num
GROUP BY decision_status
