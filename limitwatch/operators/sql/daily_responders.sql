WITH callers AS (SELECT DISTINCT call_date, acct_num FROM call_record)
SELECT call_date, count(acct_num) AS number_calls
FROM callers
GROUP BY ALL
