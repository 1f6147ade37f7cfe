-- Most frequent (city, region, area) per valid site in December 2026.
WITH c AS (
  SELECT site_id, city, region, area, count(*) AS n FROM cell_ref
  WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
    AND site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN')
  GROUP BY site_id, city, region, area)
SELECT site_id, city, region, area FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY n DESC, city ASC NULLS LAST, region ASC NULLS LAST,
                               area ASC NULLS LAST) AS rn FROM c) WHERE rn = 1
