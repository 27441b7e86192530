WITH distinct_rows (table_name, account, copies) AS (
    SELECT 'base', acct_num, count(*) FROM base
    GROUP BY acct_num, credit_limit, offer_amount, offer_date, segment, open_date, balance,
             risk_score
    UNION ALL
    SELECT 'call_record', acct_num, count(*) FROM call_record
    GROUP BY acct_num, call_date, call_seconds, call_note
    UNION ALL
    SELECT 'decision', acct_decision_id, count(*) FROM decision
    GROUP BY acct_decision_id, decision_status, decision_date
    UNION ALL
    SELECT 'change_record', account_number, count(*) FROM change_record
    GROUP BY account_number, credit_limit_after, change_date
    UNION ALL
    SELECT 'letter', account_number, count(*) FROM letter
    GROUP BY account_number, letter_code, language, letter_trigger_date
), keys AS (
    SELECT table_name, account, sum(copies) AS n, sum(copies - 1) AS surplus,
           account IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM base WHERE acct_num = account) AS orphan
    FROM distinct_rows
    GROUP BY table_name, account
), names AS (
    SELECT unnest(['base', 'call_record', 'decision', 'change_record', 'letter']) AS table_name
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (account IS NULL), 0)::BIGINT AS null_key_rows,
       count(account) AS accounts,
       count(account) FILTER (n > 1) AS repeated_accounts,
       coalesce(sum(surplus), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (orphan) AS orphan_accounts,
       coalesce(sum(n) FILTER (orphan), 0)::BIGINT AS orphan_rows
FROM names LEFT JOIN keys USING (table_name)
GROUP BY table_name
