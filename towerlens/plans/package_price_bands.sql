-- Price band of every (package, price) seen in purchases.
SELECT package_id, price,
  CASE WHEN price IS NULL OR price < 1000 THEN NULL
       WHEN price <= 2500 THEN 'deno_1000_2500' WHEN price <= 5000 THEN 'deno_2500_5000'
       WHEN price <= 7500 THEN 'deno_5000_7500' WHEN price <= 10000 THEN 'deno_7500_10000'
       WHEN price <= 12500 THEN 'deno_10000_12500' WHEN price <= 15000 THEN 'deno_12500_15000'
       WHEN price <= 20000 THEN 'deno_15000_20000' WHEN price <= 25000 THEN 'deno_20000_25000'
       WHEN price <= 30000 THEN 'deno_25000_30000' WHEN price <= 35000 THEN 'deno_30000_35000'
       WHEN price <= 40000 THEN 'deno_35000_40000' WHEN price <= 45000 THEN 'deno_40000_45000'
       WHEN price <= 50000 THEN 'deno_45000_50000' WHEN price <= 75000 THEN 'deno_50000_75000'
       WHEN price <= 100000 THEN 'deno_75000_100000' WHEN price <= 125000 THEN 'deno_100000_125000'
       WHEN price <= 150000 THEN 'deno_125000_150000' WHEN price <= 175000 THEN 'deno_150000_175000'
       WHEN price <= 200000 THEN 'deno_175000_200000' WHEN price <= 300000 THEN 'deno_200000_300000'
       ELSE 'deno_abv_300000' END AS price_band,
  count(*) AS rows
FROM package_buys GROUP BY package_id, price
