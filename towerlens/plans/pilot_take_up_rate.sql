-- Share of pilot members who bought at each pilot site in December 2026, beside that of all other subscribers seen there.
WITH pairs AS (
  SELECT DISTINCT lac || ci AS cell, site_id FROM cell_ref
  WHERE event_date BETWEEN '2026-12-01' AND '2026-12-31' AND lac || ci NOT IN ('null', 'UNKNOWN')
    AND site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN') AND site_id IN (SELECT site_id FROM site_ref)
), seen AS (
  SELECT DISTINCT l.subscriber_id, p.site_id, l.event_date
  FROM locations l JOIN pairs p ON l.lac || l.ci = p.cell WHERE l.event_date BETWEEN '2026-12-01' AND '2026-12-31'
), bought AS (
  SELECT DISTINCT s.subscriber_id, s.site_id
  FROM seen s JOIN package_buys b ON b.subscriber_id = s.subscriber_id AND b.trx_date = s.event_date
), marked AS (
  SELECT s.site_id, s.subscriber_id, s.subscriber_id IN (SELECT subscriber_id FROM pilot_members) AS member,
         b.subscriber_id IS NOT NULL AS buyer
  FROM (SELECT DISTINCT subscriber_id, site_id FROM seen) s LEFT JOIN bought b USING (subscriber_id, site_id)
)
SELECT site_id, count(*) FILTER (member) AS members, count(*) FILTER (member AND buyer) AS buyers,
       count(*) FILTER (member AND buyer) / count(*) FILTER (member) AS take_up_rate,
       count(*) FILTER (NOT member) AS others, count(*) FILTER (NOT member AND buyer) AS other_buyers,
       count(*) FILTER (NOT member AND buyer) / nullif(count(*) FILTER (NOT member), 0) AS other_rate
FROM marked GROUP BY site_id HAVING count(*) FILTER (member) > 0
