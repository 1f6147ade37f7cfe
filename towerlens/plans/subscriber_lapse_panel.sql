-- Buyers of November 2026 with their purchases and top-ups of three months, their usual city, and whether they lapse in December.
WITH buys AS (SELECT *, strftime(trx_date, '%Y%m') AS month FROM package_buys WHERE trx > 0),
loads AS (SELECT *, strftime(trx_date, '%Y%m') AS month FROM topups),
base AS (SELECT DISTINCT subscriber_id FROM buys WHERE month = '202611'),
b AS (
  SELECT subscriber_id, max(month = '202612') AS again,
         sum(revenue) FILTER (month = '202611') AS r0, sum(trx) FILTER (month = '202611') AS t0,
         sum(revenue) FILTER (month = '202610') AS r1, sum(trx) FILTER (month = '202610') AS t1,
         sum(revenue) FILTER (month = '202609') AS r2, sum(trx) FILTER (month = '202609') AS t2
  FROM buys GROUP BY subscriber_id
), l AS (
  SELECT subscriber_id, sum(amount) FILTER (month = '202611') AS a0, sum(trx) FILTER (month = '202611') AS n0,
         sum(amount) FILTER (month = '202610') AS a1, sum(trx) FILTER (month = '202610') AS n1,
         sum(amount) FILTER (month = '202609') AS a2, sum(trx) FILTER (month = '202609') AS n2
  FROM loads GROUP BY subscriber_id
), cities AS (
  SELECT DISTINCT lac || ci AS cell, city FROM cell_ref
  WHERE event_date BETWEEN '2026-11-01' AND '2026-11-30' AND city IS NOT NULL
), votes AS (
  SELECT subscriber_id, city, row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, city) AS place
  FROM locations JOIN cities ON lac || ci = cell WHERE event_date BETWEEN '2026-11-01' AND '2026-11-30'
  GROUP BY subscriber_id, city
)
SELECT subscriber_id, CAST(NOT again AS INTEGER) AS lapse, city,
       coalesce(r0, 0)::BIGINT AS m0_pkg_rev, coalesce(t0, 0)::BIGINT AS m0_pkg_trx, coalesce(a0, 0)::BIGINT AS m0_recharge,
       coalesce(n0, 0)::BIGINT AS m0_recharge_trx,
       coalesce(r1, 0)::BIGINT AS m1_pkg_rev, coalesce(t1, 0)::BIGINT AS m1_pkg_trx, coalesce(a1, 0)::BIGINT AS m1_recharge,
       coalesce(n1, 0)::BIGINT AS m1_recharge_trx,
       coalesce(r2, 0)::BIGINT AS m2_pkg_rev, coalesce(t2, 0)::BIGINT AS m2_pkg_trx, coalesce(a2, 0)::BIGINT AS m2_recharge,
       coalesce(n2, 0)::BIGINT AS m2_recharge_trx
FROM base JOIN b USING (subscriber_id) LEFT JOIN l USING (subscriber_id)
LEFT JOIN (SELECT subscriber_id, city FROM votes WHERE place = 1) USING (subscriber_id)
