-- Complete top-up rows loaded two or more times.
SELECT event_date, trx_date, subscriber_id, flag, upstream, denom, trx, amount, count(*) AS copies
FROM topups GROUP BY ALL HAVING count(*) >= 2
