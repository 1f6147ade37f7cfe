-- Outlets listed in two or more register rows.
WITH r AS (SELECT point_id, site_id, count(*) AS n FROM pos_points WHERE kind = 'OUTLET'
           GROUP BY point_id, kind, site_id, chain, outlet_class, lon, lat)
SELECT point_id, sum(n)::BIGINT AS rows, count(DISTINCT site_id) AS sites, sum(n - 1)::BIGINT AS exact_repeats
FROM r GROUP BY point_id HAVING sum(n) >= 2
