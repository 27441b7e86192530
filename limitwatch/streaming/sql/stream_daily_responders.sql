SELECT call_date, count(DISTINCT acct_num) AS responders, count(acct_num) AS calls
FROM call_record
GROUP BY ALL
