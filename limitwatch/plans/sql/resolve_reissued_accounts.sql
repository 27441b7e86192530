WITH RECURSIVE walks (retired, reached, visited) AS (
    SELECT old_account_number, new_account_number, [old_account_number] FROM account_reissue
    UNION ALL
    SELECT retired, new_account_number, list_append(visited, reached)
    FROM walks JOIN account_reissue ON old_account_number = reached
    WHERE NOT list_contains(visited, reached)
), ends AS (
    SELECT retired, reached AS current_account_number, len(visited)::INTEGER AS hops
    FROM walks ANTI JOIN account_reissue ON old_account_number = reached
)
SELECT old_account_number, current_account_number, hops, hops IS NULL AS is_loop
FROM account_reissue LEFT JOIN ends ON retired = old_account_number
