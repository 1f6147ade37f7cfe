-- Five channel attributes of every distinct (flag, upstream) pair of top-ups.
WITH dim AS (
  SELECT id, CASE source_type WHEN 'GATEWAY' THEN 'G' WHEN 'NETGATE' THEN 'GN' ELSE source_type END AS code,
         report_type AS d_rt, channel_group AS d_cg, channel_category AS d_cc, channel_name AS d_cn
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_date DESC, source_type ASC NULLS LAST,
          channel_group ASC NULLS LAST, channel_category ASC NULLS LAST, channel_name ASC NULLS LAST,
          merchant ASC NULLS LAST, report_type ASC NULLS LAST, report_group ASC NULLS LAST) AS rn
        FROM channel_ref) WHERE rn = 1),
p AS (SELECT DISTINCT flag, upstream FROM topups),
a AS (
  SELECT p.flag, p.upstream, d_rt, d_cg, d_cc, d_cn,
         (p.flag IS NULL OR p.flag IN ('RT', 'R', 'RTL', '', 'NA', 'N/A')) AS trad,
         coalesce(p.flag IN ('GW', 'GN', 'G'), false) AS gw,
         coalesce(contains(p.upstream, 'ONLN'), false) AS onl
  FROM p LEFT JOIN dim ON p.flag = dim.code AND p.upstream = dim.id)
SELECT flag, upstream,
  CASE WHEN trad THEN 'TRADITIONAL' WHEN gw AND upper(d_rt) IN ('DEALER', 'PHYSICAL') THEN 'TRADITIONAL' ELSE 'MODERN' END AS report_group,
  CASE WHEN d_rt IS NOT NULL THEN d_rt WHEN gw THEN 'OTHERS' WHEN trad AND onl THEN 'DEALER'
       WHEN trad AND upstream IS NOT NULL AND NOT onl THEN 'OUTLET' ELSE 'OTHERS ' END AS report_type,
  CASE WHEN d_cg IS NOT NULL THEN d_cg WHEN gw THEN 'OTHERS' WHEN trad AND onl THEN 'DEALER'
       WHEN trad AND upstream IS NOT NULL AND NOT onl THEN 'OUTLET' ELSE 'OTHERS ' END AS channel_group,
  CASE WHEN d_cc IS NOT NULL THEN d_cc WHEN gw THEN 'OTHERS' WHEN trad AND onl THEN 'AD ONLINE'
       WHEN trad AND upstream IS NOT NULL AND NOT onl THEN 'AUTHORIZED DEALER' ELSE 'OTHERS ' END AS channel_category,
  CASE WHEN d_cn IS NOT NULL THEN d_cn WHEN gw THEN 'OTHERS'
       WHEN trad AND onl AND contains(upstream, 'ALPHAONLN') THEN 'ALPHA'
       WHEN trad AND onl AND contains(upstream, 'BETAONLN') THEN 'BETA'
       WHEN trad AND upstream IS NOT NULL AND NOT onl THEN 'OUTLET' ELSE 'OTHERS ' END AS channel_name
FROM a
