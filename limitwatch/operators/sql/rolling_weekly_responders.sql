SELECT call_date + age::INTEGER AS week_end,
       count(DISTINCT acct_num) AS responders,
       count(*) AS calls
FROM (SELECT acct_num, call_date, unnest(range(7)) AS age FROM call_record)
WHERE acct_num IS NOT NULL AND call_date IS NOT NULL
GROUP BY ALL
