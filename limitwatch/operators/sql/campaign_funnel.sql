WITH progress AS (
    SELECT acct_num, segment,
           CASE WHEN NOT EXISTS (SELECT 1 FROM call_record c WHERE c.acct_num = b.acct_num) THEN 1
                WHEN NOT EXISTS (SELECT 1 FROM decision WHERE acct_decision_id = acct_num
                                 AND decision_status IS NOT NULL) THEN 2
                WHEN NOT EXISTS (SELECT 1 FROM decision WHERE acct_decision_id = acct_num
                                 AND decision_status = 'AP') THEN 3
                WHEN NOT EXISTS (SELECT 1 FROM change_record WHERE account_number = acct_num) THEN 4
                WHEN NOT EXISTS (SELECT 1 FROM letter WHERE account_number = acct_num
                                 AND letter_code IN ('AE001', 'AE002')) THEN 5
                ELSE 6
           END AS stages
    FROM base b
    WHERE acct_num IS NOT NULL
)
SELECT grouping(segment) = 1 AS is_total, segment,
       count(DISTINCT acct_num) AS offered,
       count(DISTINCT acct_num) FILTER (stages >= 2) AS called,
       count(DISTINCT acct_num) FILTER (stages >= 3) AS decided,
       count(DISTINCT acct_num) FILTER (stages >= 4) AS approved,
       count(DISTINCT acct_num) FILTER (stages >= 5) AS changed,
       count(DISTINCT acct_num) FILTER (stages >= 6) AS notified,
       notified / nullif(offered, 0) AS conversion
FROM progress
GROUP BY ROLLUP (segment)
