WITH offered AS (
    SELECT acct_num, count(*) AS offers FROM base WHERE acct_num IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT acct_num, 1 FROM base WHERE acct_num IS NULL
), shapes AS (
    SELECT offers,
           (SELECT count(*) FROM decision WHERE acct_decision_id = acct_num) AS decisions,
           (SELECT count(*) FROM letter WHERE account_number = acct_num) AS letters,
           (SELECT count(*) FROM change_record WHERE account_number = acct_num) AS changes
    FROM offered
)
SELECT *,
       count(*) AS accounts,
       sum(offers * greatest(decisions, 1) * greatest(letters, 1) * greatest(changes, 1))::BIGINT
           AS report_rows
FROM shapes
GROUP BY ALL
