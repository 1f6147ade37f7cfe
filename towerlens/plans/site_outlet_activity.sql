-- Per site, December 2026: outlets, active outlets (2+ counted sales) and their sales.
WITH tok AS (
  SELECT DISTINCT token, number FROM reseller_tokens
  WHERE event_date = (SELECT max(event_date) FROM reseller_tokens)),
allowed AS (
  SELECT token FROM tok WHERE number IS NULL OR number NOT IN (SELECT number FROM dealer_numbers)),
tx AS (
  SELECT outlet_id, amount FROM outlet_txns
  WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' AND channel IN ('REGULAR', 'STARTER', 'PACKAGE')
  UNION ALL
  SELECT t.outlet_id, t.amount FROM outlet_txns t JOIN allowed a ON t.reseller_token = a.token
  WHERE t.event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' AND t.channel = 'VOUCHER'),
per_outlet AS (SELECT outlet_id, count(*) AS t, coalesce(sum(amount), 0) AS r FROM tx GROUP BY outlet_id),
outlets AS (SELECT DISTINCT site_id, point_id FROM pos_points WHERE kind = 'OUTLET'),
per_site AS (
  SELECT o.site_id, count(*) AS outlet_num,
         count(*) FILTER (WHERE coalesce(p.t, 0) >= 2) AS active_outlet_num,
         sum(CASE WHEN coalesce(p.t, 0) >= 2 THEN p.t END) AS active_trx,
         sum(CASE WHEN coalesce(p.t, 0) >= 2 THEN p.r END) AS active_revenue
  FROM outlets o LEFT JOIN per_outlet p ON o.point_id = p.outlet_id GROUP BY o.site_id),
prof_counts AS (
  SELECT site_id, city, region, area, count(*) AS n FROM cell_ref
  WHERE event_date BETWEEN DATE '2026-11-01' AND DATE '2026-12-31'
    AND site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN')
  GROUP BY site_id, city, region, area),
prof AS (
  SELECT site_id, city, region, area FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n DESC, city ASC NULLS LAST, region ASC NULLS LAST,
                                 area ASC NULLS LAST) AS rn FROM prof_counts) WHERE rn = 1),
spine AS (SELECT DISTINCT site_id, archetype FROM site_ref)
SELECT '202612' AS period, s.site_id, s.archetype,
       coalesce(ps.outlet_num, 0)::BIGINT AS outlet_num, coalesce(ps.active_outlet_num, 0)::BIGINT AS active_outlet_num,
       coalesce(ps.active_trx, 0)::BIGINT AS active_trx, coalesce(ps.active_revenue, 0)::BIGINT AS active_revenue,
       pr.city, pr.region, pr.area
FROM spine s LEFT JOIN per_site ps ON s.site_id = ps.site_id LEFT JOIN prof pr ON s.site_id = pr.site_id
