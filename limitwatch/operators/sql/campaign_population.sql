SELECT count(*) AS total_population
FROM base
WHERE acct_num IS NOT NULL
