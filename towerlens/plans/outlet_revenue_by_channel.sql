-- December 2026 revenue per outlet and channel.
WITH o AS (SELECT point_id, min(outlet_class) AS outlet_class FROM pos_points WHERE kind = 'OUTLET' GROUP BY point_id),
s AS (
  SELECT outlet_id,
    coalesce(sum(amount) FILTER (WHERE channel = 'REGULAR'), 0) AS rev_regular,
    coalesce(sum(amount) FILTER (WHERE channel = 'STARTER'), 0) AS rev_starter,
    coalesce(sum(amount) FILTER (WHERE channel = 'PACKAGE'), 0) AS rev_package,
    coalesce(sum(amount) FILTER (WHERE channel = 'VOUCHER'), 0) AS rev_voucher
  FROM outlet_txns WHERE event_date BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' GROUP BY outlet_id)
SELECT s.outlet_id, o.outlet_class, rev_regular::BIGINT AS rev_regular, rev_starter::BIGINT AS rev_starter,
       rev_package::BIGINT AS rev_package, rev_voucher::BIGINT AS rev_voucher,
       (rev_regular + rev_starter + rev_package + rev_voucher)::BIGINT AS rev_outlet
FROM s JOIN o ON s.outlet_id = o.point_id
