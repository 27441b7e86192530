WITH counts AS (
    SELECT count(*) FILTER (decision_status = 'AP') AS approvals,
           count(*) FILTER (decision_status = 'DL') AS declines,
           nullif(count(acct_decision_id), 0) AS decisions
    FROM decision
)
SELECT approvals / decisions AS approval_rate, declines / decisions AS decline_rate
FROM counts
