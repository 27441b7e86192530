WITH pairs AS (
    SELECT acct_num, decision_status, segment,
           (floor(risk_score / 50) * 50)::BIGINT AS risk_band,
           strftime(decision_date, '%Y-%m') AS decision_month
    FROM base JOIN decision ON acct_decision_id = acct_num
)
SELECT grouping(segment, risk_band, decision_month)::INTEGER AS rolled_up,
       segment, risk_band, decision_month,
       count(*) AS decisions,
       count(DISTINCT acct_num) AS accounts,
       count(*) FILTER (decision_status = 'AP') / count(*) AS approval_rate,
       count(*) FILTER (decision_status = 'DL') / count(*) AS decline_rate
FROM pairs
GROUP BY CUBE (segment, risk_band, decision_month)
HAVING count(*) > 0
