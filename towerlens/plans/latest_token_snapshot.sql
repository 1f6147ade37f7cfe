-- Token pairs of the newest snapshot.
SELECT DISTINCT token, number FROM reseller_tokens WHERE event_date = (SELECT max(event_date) FROM reseller_tokens)
