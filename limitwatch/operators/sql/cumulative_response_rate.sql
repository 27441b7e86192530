WITH calls AS (
    SELECT acct_num, call_date, min(call_date) OVER (PARTITION BY acct_num) AS first_date
    FROM call_record SEMI JOIN base USING (acct_num)
    WHERE call_date IS NOT NULL
), days AS (
    SELECT call_date,
           count(DISTINCT acct_num) AS responders,
           count(DISTINCT acct_num) FILTER (call_date = first_date) AS new_responders
    FROM calls
    GROUP BY call_date
)
SELECT *,
       (sum(new_responders) OVER (ORDER BY call_date))::BIGINT AS cumulative_responders,
       cumulative_responders / (SELECT count(DISTINCT acct_num) FROM base) AS response_rate
FROM days
