WITH members AS (
    SELECT b.offer_date, b.acct_num,
           ((min(c.call_date) - b.offer_date) // 7)::INTEGER AS week_no,
           count(*) OVER (PARTITION BY b.offer_date) AS wave_size
    FROM base b
    LEFT JOIN call_record c ON c.acct_num = b.acct_num AND c.call_date >= b.offer_date
    WHERE b.acct_num IS NOT NULL AND b.offer_date IS NOT NULL
    GROUP BY b.offer_date, b.acct_num
)
SELECT offer_date, week_no, wave_size,
       count(*) AS responders,
       sum(count(*)) OVER (PARTITION BY offer_date ORDER BY week_no) / wave_size AS cumulative_rate
FROM members
WHERE week_no IS NOT NULL
GROUP BY offer_date, week_no, wave_size
