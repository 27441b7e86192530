SELECT call_date, count(*) FILTER (acct_num IS NOT NULL) AS number_calls
FROM call_record
GROUP BY ALL
