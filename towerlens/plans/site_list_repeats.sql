-- Sites listed in two or more site rows.
SELECT site_id, count(*) AS rows, count(DISTINCT (site_id, archetype, region, city, lon, lat, wkt, pop, penetration,
       market_share, revenue_total, demand_forecast, site_index)) AS distinct_rows
FROM site_ref GROUP BY site_id HAVING count(*) >= 2
