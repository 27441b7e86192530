WITH arrivals (feed, load_date, own_date) AS (
    SELECT 'call_record', loaded_at::DATE, call_date FROM call_record
    UNION ALL SELECT 'decision', loaded_at::DATE, decision_date FROM decision
    UNION ALL SELECT 'change_record', loaded_at::DATE, change_date FROM change_record
    UNION ALL SELECT 'letter', loaded_at::DATE, letter_trigger_date FROM letter
)
SELECT feed, load_date,
       count(*) AS loaded_rows,
       count(*) FILTER (own_date IS NULL) AS undated_rows,
       count(*) FILTER (own_date > load_date) AS future_rows,
       count(*) FILTER (load_date - own_date > 1) AS late_rows,
       max(load_date - own_date)::INTEGER AS max_delay_days
FROM arrivals
GROUP BY ALL
