-- Each distinct stored phone and its mask.
SELECT phone, '***-***-' || right(phone, 4) AS masked_phone
FROM (SELECT DISTINCT phone FROM customers_raw WHERE phone IS NOT NULL)
