-- Monthly top-up counts, value and buyers per denomination band over the whole history.
SELECT strftime(trx_date, '%Y-%m') AS period,
  CASE WHEN denom < 5000 THEN '01. <5k' WHEN denom = 5000 THEN '02. 5k' WHEN denom < 10000 THEN '03. 6-9k'
       WHEN denom = 10000 THEN '04. 10k' WHEN denom < 20000 THEN '05. 11-19k' WHEN denom = 20000 THEN '06. 20k'
       WHEN denom < 25000 THEN '07. 21-24k' WHEN denom = 25000 THEN '08. 25k' WHEN denom < 50000 THEN '09. 26-49k'
       WHEN denom = 50000 THEN '10. 50k' WHEN denom < 100000 THEN '11. 51-99k' WHEN denom = 100000 THEN '12. 100k'
       WHEN denom > 100000 THEN '13. >100k' END AS denom_band,
  sum(trx)::BIGINT AS total_trx, sum(amount)::BIGINT AS total_amount, count(DISTINCT subscriber_id) AS subscribers
FROM topups GROUP BY 1, 2
