SELECT acct_decision_id, decision_date, letter_trigger_date,
       (decision_date - letter_trigger_date)::INTEGER AS n_days,
       n_days > 0 AS early_by_day,
       date_diff('month', letter_trigger_date, decision_date) > 0 AS early_by_month
FROM decision
LEFT JOIN letter ON account_number = acct_decision_id
