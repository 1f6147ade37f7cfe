-- Sites where each pilot member was seen in December 2026 (NULL when a location has no site).
WITH l AS (SELECT DISTINCT subscriber_id, lac || ci AS cell_key FROM locations
           WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
             AND subscriber_id IN (SELECT subscriber_id FROM pilot_members)),
pairs AS (SELECT DISTINCT lac || ci AS cell_key, site_id FROM cell_ref
          WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31'
            AND lac || ci IS NOT NULL AND lac || ci NOT IN ('null', 'UNKNOWN')
            AND site_id IS NOT NULL AND site_id NOT IN ('null', 'UNKNOWN'))
SELECT DISTINCT l.subscriber_id, p.site_id FROM l LEFT JOIN pairs p ON l.cell_key = p.cell_key
