SELECT d.acct_decision_id, d.decision_status, d.decision_date,
       earlier.prior_calls, earlier.last_call_date,
       (d.decision_date - earlier.last_call_date)::INTEGER AS wait_days
FROM decision d, LATERAL (
    SELECT count(*) AS prior_calls, max(c.call_date) AS last_call_date
    FROM call_record c
    WHERE c.acct_num = d.acct_decision_id AND c.call_date <= d.decision_date
) earlier
