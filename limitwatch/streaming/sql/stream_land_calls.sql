SELECT DISTINCT acct_num, call_date, call_seconds, call_note
FROM call_record
