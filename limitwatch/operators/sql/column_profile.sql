WITH frequencies (table_name, column_name, value, place, copies) AS (
    SELECT 'base', 'acct_num', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT acct_num AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'credit_limit', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT credit_limit AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'offer_amount', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT offer_amount AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'offer_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT offer_date AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'segment', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT segment AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'open_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT open_date AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'balance', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT balance AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'base', 'risk_score', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT risk_score AS v FROM base) GROUP BY v
    UNION ALL
    SELECT 'call_record', 'acct_num', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT acct_num AS v FROM call_record) GROUP BY v
    UNION ALL
    SELECT 'call_record', 'call_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT call_date AS v FROM call_record) GROUP BY v
    UNION ALL
    SELECT 'call_record', 'call_seconds', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT call_seconds AS v FROM call_record) GROUP BY v
    UNION ALL
    SELECT 'call_record', 'call_note', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT call_note AS v FROM call_record) GROUP BY v
    UNION ALL
    SELECT 'decision', 'acct_decision_id', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT acct_decision_id AS v FROM decision) GROUP BY v
    UNION ALL
    SELECT 'decision', 'decision_status', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT decision_status AS v FROM decision) GROUP BY v
    UNION ALL
    SELECT 'decision', 'decision_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT decision_date AS v FROM decision) GROUP BY v
    UNION ALL
    SELECT 'change_record', 'account_number', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT account_number AS v FROM change_record) GROUP BY v
    UNION ALL
    SELECT 'change_record', 'credit_limit_after', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT credit_limit_after AS v FROM change_record) GROUP BY v
    UNION ALL
    SELECT 'change_record', 'change_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT change_date AS v FROM change_record) GROUP BY v
    UNION ALL
    SELECT 'letter', 'account_number', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT account_number AS v FROM letter) GROUP BY v
    UNION ALL
    SELECT 'letter', 'letter_code', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT letter_code AS v FROM letter) GROUP BY v
    UNION ALL
    SELECT 'letter', 'language', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT language AS v FROM letter) GROUP BY v
    UNION ALL
    SELECT 'letter', 'letter_trigger_date', v::VARCHAR, rank() OVER (ORDER BY v), count(*)
    FROM (SELECT letter_trigger_date AS v FROM letter) GROUP BY v
), profiled (table_name, column_name) AS (
    SELECT 'base', unnest(['acct_num', 'credit_limit', 'offer_amount', 'offer_date', 'segment',
        'open_date', 'balance', 'risk_score'])
    UNION ALL
    SELECT 'call_record', unnest(['acct_num', 'call_date', 'call_seconds', 'call_note'])
    UNION ALL
    SELECT 'decision', unnest(['acct_decision_id', 'decision_status', 'decision_date'])
    UNION ALL
    SELECT 'change_record', unnest(['account_number', 'credit_limit_after', 'change_date'])
    UNION ALL
    SELECT 'letter', unnest(['account_number', 'letter_code', 'language', 'letter_trigger_date'])
)
SELECT table_name, column_name,
       coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
       arg_min(value, place) AS min_value,
       arg_max(value, place) AS max_value
FROM profiled LEFT JOIN frequencies USING (table_name, column_name)
GROUP BY table_name, column_name
