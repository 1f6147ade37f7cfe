-- Newest snapshot row per channel id.
SELECT id, event_date, source_type, channel_group, channel_category, channel_name, merchant, report_type, report_group
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_date DESC, source_type ASC NULLS LAST,
        channel_group ASC NULLS LAST, channel_category ASC NULLS LAST, channel_name ASC NULLS LAST,
        merchant ASC NULLS LAST, report_type ASC NULLS LAST, report_group ASC NULLS LAST) AS rn
      FROM channel_ref) WHERE rn = 1
