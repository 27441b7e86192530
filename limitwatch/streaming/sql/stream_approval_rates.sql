SELECT decision_date - age::INTEGER AS week_start,
       count(acct_decision_id) AS decisions,
       count(*) FILTER (decision_status = 'AP') / nullif(decisions, 0) AS approval_rate,
       count(*) FILTER (decision_status = 'DL') / nullif(decisions, 0) AS decline_rate
FROM (SELECT *, unnest(range(7)) AS age FROM decision)
WHERE decision_date IS NOT NULL
GROUP BY week_start
