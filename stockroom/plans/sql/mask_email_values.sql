-- Each distinct stored email and its mask.
SELECT email, CASE WHEN strpos(email, '@') > 0 THEN '***@' || split_part(email, '@', 2) END AS masked_email
FROM (SELECT DISTINCT email FROM customers_raw WHERE email IS NOT NULL)
