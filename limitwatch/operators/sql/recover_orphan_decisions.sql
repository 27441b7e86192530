WITH RECURSIVE walks (acct_num, reached, visited) AS (
    SELECT DISTINCT acct_num, acct_num, [acct_num] FROM base
    UNION ALL
    SELECT acct_num, new_account_number, list_append(visited, new_account_number)
    FROM walks JOIN account_reissue ON old_account_number = reached
    WHERE NOT list_contains(visited, new_account_number)
), orphans AS (
    SELECT acct_decision_id, count(*) AS decision_rows
    FROM decision ANTI JOIN base ON acct_num = acct_decision_id
    WHERE acct_decision_id IS NOT NULL
    GROUP BY ALL
)
SELECT acct_decision_id, decision_rows,
       count(walks.acct_num) AS offered_forerunners,
       first(walks.acct_num ORDER BY len(visited), walks.acct_num) AS acct_num,
       (min(len(visited)) - 1)::INTEGER AS hops
FROM orphans LEFT JOIN walks ON reached = acct_decision_id
GROUP BY acct_decision_id, decision_rows
