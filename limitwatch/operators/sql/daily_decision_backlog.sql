WITH openings AS (
    SELECT acct_num, min(call_date) AS opens
    FROM call_record
    WHERE acct_num IS NOT NULL AND call_date IS NOT NULL
    GROUP BY acct_num
), requests AS (
    SELECT opens, (
        SELECT min(decision_date)
        FROM decision
        WHERE acct_decision_id = acct_num AND decision_status IS NOT NULL AND decision_date >= opens
    ) AS closes
    FROM openings
), days AS (
    SELECT opens AS backlog_date FROM requests
    UNION
    SELECT closes FROM requests WHERE closes IS NOT NULL
)
SELECT backlog_date,
       count(*) FILTER (opens = backlog_date) AS opened,
       count(*) FILTER (closes = backlog_date) AS closed,
       count(*) FILTER (closes IS NULL OR closes > backlog_date) AS backlog
FROM days JOIN requests ON opens <= backlog_date
GROUP BY backlog_date
