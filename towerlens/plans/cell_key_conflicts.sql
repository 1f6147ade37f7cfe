-- Cell keys built from several (lac, ci) pairs or mapped to several valid sites.
SELECT lac || ci AS cell_key, count(DISTINCT (lac, ci)) AS pairs,
       count(DISTINCT CASE WHEN site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN') THEN site_id END) AS sites
FROM cell_ref
WHERE event_date BETWEEN DATE '2026-09-01' AND DATE '2026-12-31' AND lac IS NOT NULL AND ci IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT (lac, ci)) > 1
    OR count(DISTINCT CASE WHEN site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN') THEN site_id END) > 1
