WITH calls AS (
    SELECT *, call_date - lag(call_date) OVER (PARTITION BY acct_num ORDER BY call_date) AS gap
    FROM call_record
    WHERE acct_num IS NOT NULL AND call_date IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap IS NULL OR gap > 7)
               OVER (PARTITION BY acct_num ORDER BY call_date) AS episode_no
    FROM calls
)
SELECT acct_num,
       episode_no::INTEGER AS episode_no,
       min(call_date) AS first_date,
       max(call_date) AS last_date,
       count(*) AS calls,
       coalesce(sum(call_seconds) FILTER (call_seconds > 0), 0)::BIGINT AS talk_seconds
FROM numbered
GROUP BY ALL
