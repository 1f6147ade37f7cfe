-- Reseller numbers in international form.
SELECT number,
  CASE WHEN starts_with(number, '0') THEN '62' || substr(number, 2)
       WHEN starts_with(number, '8') THEN '62' || number ELSE number END AS normalized
FROM (SELECT number FROM reseller_tokens UNION SELECT number FROM dealer_numbers) WHERE number IS NOT NULL
